"""Licence detection by sentence matching, using only built-in Spark functions.

Text is split into sentences, and each is normalised and mapped to the identifiers of the patterns it matches, or to
``Other``. Ordered rules then replace identifier sequences with the corresponding licence. See German et al.,
"A sentence-matching method for automatic license identification of source code files" (2010).
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from riskloom.llm.license_rules import (
    CATEGORIES,
    CUES,
    NEGATED_GRANT_PATTERN,
    GRANTS_AFTER_RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
)

# Comment markers, bullets and clause numbers at the start of a line.
_LINE_PREFIX = r"(?m)^[ \t/*#;%>-]*+(?:\(?\d[.)](?= ))?"

# A sentence ends at a blank line, after a tag line, or at punctuation followed by whitespace.
_SENTENCE_END = (
    r"\n[ \t\r]*+\n|(?<!\b[vV]|\b[vV]er|\bInc|\bLtd)[.!?](?:\s++\d[.)])?(?=\s|$)"
)
_TAG_LINE = r"(?im)^(?:SPDX-License-Identifier|Licen[sc]e):.*"

_NORMALISATION_RULES = (
    (r"©", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"licenc", "licens"),
    (r"(?:\b(?:version|ver|v) ?|(?<=gpl)v?)(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r" +", " "),
)


def scan_licenses(docs_df: DataFrame) -> DataFrame:
    """Scan the full ``text`` of each row and add licence detection columns, without a shuffle.

    ``license_sentences`` lists the identifiers of recognised sentences in document order. ``licenses`` lists the sorted
    SPDX identifiers of the matching rules; a grant that matches no rule is reported as ``LicenseRef-Unknown``.
    ``license_category`` is the most restrictive of their categories. Mere mentions of a licence and negated grants do
    not count as licences. Null or empty text yields empty arrays and the category ``none``.
    """
    license_ids = array_join("licenses", " ")
    category = coalesce(
        *(
            when(license_ids.rlike(pattern), name)
            for name, pattern in CATEGORIES.items()
        ),
        lit("none"),
    )
    sentence_ids = array_remove(
        array_remove(split("license_sentences", " "), ""), "Other"
    )
    return (
        docs_df.withColumn(
            "license_sentences", _identifier_sequence(col("text").cast("string"))
        )
        .withColumn("licenses", _apply_rules(col("license_sentences")))
        .withColumns({"license_sentences": sentence_ids, "license_category": category})
    )


def normalize_sentence(sentence: Column) -> Column:
    """Normalise a sentence to the form expected by the patterns in ``license_rules``."""
    return trim(
        reduce(
            lambda text, rule: regexp_replace(text, *rule),
            _NORMALISATION_RULES,
            lower(sentence),
        )
    )


def _has_license_cue(text: Column) -> Column:
    return exists(
        array(lower(text)),
        lambda lower_text: reduce(or_, (lower_text.contains(cue) for cue in CUES)),
    )


def _identifier_sequence(text: Column) -> Column:
    """Concatenate all sentence identifiers, each with a trailing space. Text with no cue yields an empty string."""
    cleaned_text = regexp_replace(
        regexp_replace(text, _LINE_PREFIX, ""), _TAG_LINE, "\n\n$0\n\n"
    )
    sentences = F.filter(
        split(cleaned_text, _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}")
    )
    normalized = transform(
        sentences,
        lambda sentence: when(_has_license_cue(sentence), normalize_sentence(sentence)),
    )
    return when(
        _has_license_cue(text),
        array_join(transform(normalized, _classify_sentence), ""),
    ).otherwise("")


def _classify_sentence(sentence: Column) -> Column:
    matches = concat_ws(
        "",
        *(
            when(sentence.rlike(pattern), f"{name} ")
            for name, pattern in SENTENCE_PATTERNS.items()
        ),
    )
    sentence_ids = (
        when(sentence.isNull(), "")
        .when(sentence.rlike(NEGATED_GRANT_PATTERN), "Denial ")
        .otherwise(matches)
    )
    return regexp_replace(sentence_ids, "^$", "Other ")


def _apply_rules(sequence: Column) -> Column:
    rewritten = regexp_replace(
        sequence, f"AllRights (?={'|'.join(GRANTS_AFTER_RIGHTS_RESERVED)})", ""
    )
    for spdx_id, rule in RULES:
        patterns = (
            f"(?:{re.escape(token.rstrip('?'))} ){'?' * token.endswith('?')}"
            for token in rule.split()
        )
        rewritten = regexp_replace(
            rewritten, r"(?<!\S)" + "".join(patterns), f"<{spdx_id}> "
        )
    license_ids = sort_array(
        array_distinct(regexp_extract_all(rewritten, lit("<([^>]+)>")))
    )
    return when(sequence == "", array().cast("array<string>")).otherwise(license_ids)
