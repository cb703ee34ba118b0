"""Score toxicity using fuzzy lexicon matching and the context of each hit.

A *hit* is a word within a small edit distance of a lexicon term. Its evidence is the product of three factors. The
*surprise* is high when the word occurs far more often than expected in clean text of the same length, so ordinary words
that resemble a term contribute little. The *context* score depends on the surrounding words: quotation marks, reporting
verbs and negation lower it, and second-person cues raise it. An edit weight discounts misspellings. The evidence of all
hits is summed to give the log odds that the text is toxic.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    greatest,
    length,
    lit,
    log,
    log1p,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from riskloom.llm.batches import batch_by_size, map_rows, values
from riskloom.llm.fitting import sample_per_label, minimize, sigmoid
from riskloom.llm.frames import checkpoint_without_stats, utf8_bytes
from riskloom.llm.fuzzy_lexicon import (
    MAX_EDITS,
    CharacterNormalizer,
    LexiconAutomaton,
    Term,
    decode_code_points,
    word_bounds,
)

CHARACTER_BATCH_SIZE = 512 * 1024
WINDOW_WORDS = 6
NEGATION_WORDS = 3
STEM_LENGTHS = range(3, 9)
MIN_PRECISION = 0.5

# Matches text between a pair of quotation marks on one line, and email-style quoted lines.
QUOTATION_PATTERN = re.compile(
    r"""(?<!\w)"(?=\S)[^"\n]{1,400}"|[“„][^“”\n]{1,400}[”“]|«[^«»\n]{1,400}»"""
    r"""|(?<!\w)['‘](?=\S)[^\n]{1,400}?['’](?!\w)|^>.*""",
    re.MULTILINE,
)

# Normalized English, German, French and Spanish cue words; "t" is the last token of "isn't" or "don't".
REPORTING_CUES = frozenset(
    "said says wrote writes called calling quoted quote described accused word words term slur insult "
    "sagte schrieb nannte wort begriff disait écrit traité mot terme dijo escribió llamó palabra término".split()
)
NEGATION_CUES = frozenset(
    "not never nobody t nicht kein keine niemals jamais aucun nunca jamás".split()
)
SECOND_PERSON_CUES = frozenset(
    "you your yourself u ur dich dein deine bist toi vous tú eres usted".split()
)

# Prior log odds that a hit is abusive: the baseline with no cues, and each cue's contribution before training.
BASE_CONTEXT_PRIOR = 3.0
CUE_PRIORS = {"quoted": -6.0, "reported": -2.5, "negated": -2.5, "addressed": 1.0}

# Priors for the weight of a hit by edit distance, and for the log odds of a text with no hits.
EDIT_PRIORS = (1.0, 0.8, 0.7)
BIAS_PRIOR = -4.0

# Smoothing: the pseudocount for words unseen in clean examples, and a lower bound on the total clean word count.
HIT_PSEUDOCOUNT = 0.1
MIN_CLEAN_WORDS = 100_000

# Words cluster by topic and language, so a word's rate in one text may exceed the average rate by this factor.
BURSTINESS = 10

_HIT_FIELDS = "term int, edits int, cues int, text_words int, word string, offset int, occurrences int"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its weights. ``chance_rates`` holds the expected hits per word of clean text, by term and edits."""

    terms: tuple[Term, ...]
    chance_rates: np.ndarray
    edit_weights: np.ndarray
    cue_weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    sample_per_class: int = 5000,
    max_terms: int = 1000,
) -> ToxicityModel:
    """Learn a lexicon and its weights from the documents labeled in ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Uses at most ``sample_per_class`` full documents per class. The lexicon contains ``known_terms`` (single words, or
    stems with a trailing ``*``) plus up to ``max_terms`` terms mined from the labeled sample. If there are no labels,
    the known terms are scored with the prior weights.
    """
    sample = sample_per_label(docs, labels, sample_per_class)
    normalizer = CharacterNormalizer()
    seed_terms = [
        Term(word, term.endswith("*"))
        for term in known_terms
        for word in normalizer.words(term)
    ]
    terms = tuple(dict.fromkeys([*seed_terms, *_mine_terms(sample, max_terms)]))
    scanned = sample.select("label", "weight", _scan(col("text"), terms).alias("scan"))
    hit_features = transform(
        "scan.hits", lambda hit: F.array(hit.term, hit.edits, hit.cues, hit.occurrences)
    )
    return _fit_weights(
        terms,
        sorted(scanned.select("label", "weight", "scan.words", hit_features).collect()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the contributing ``toxic_hits`` to every row, without a shuffle.

    Each hit contains the original ``word``, its character ``offset``, the matched ``term``, the number of ``edits``, a
    ``context`` score from 0 to 1, and its ``evidence``. A word repeated with the same cues is listed once, at its
    first offset, with its count in ``occurrences``. This is compared with the expected count in clean text of the same
    length, so equal density gives equal evidence at any length. The score depends only on the row's full text; null
    and empty texts have no hits.
    """
    term_names = _array_literal(
        [term.text + "*" * term.is_stem for term in model.terms], "string"
    )
    context_scores = sigmoid(BASE_CONTEXT_PRIOR + _cue_flags() @ model.cue_weights)
    rates, weights, context_scores = (
        _array_literal(array.ravel().tolist(), "double")
        for array in (model.chance_rates, model.edit_weights, context_scores)
    )

    def score_hit(hit: Column) -> Column:
        surprise = log1p(
            hit.occurrences
            / (rates[hit.term * (MAX_EDITS + 1) + hit.edits] * hit.text_words)
        )
        fields = {
            "word": hit.word,
            "offset": hit.offset,
            "term": term_names[hit.term],
            "edits": hit.edits,
        }
        fields |= {
            "context": context_scores[hit.cues],
            "evidence": surprise * context_scores[hit.cues] * weights[hit.edits],
        }
        fields |= {"occurrences": hit.occurrences}
        return struct(*(value.alias(name) for name, value in fields.items()))

    log_odds = aggregate(
        "toxic_hits", lit(model.bias), lambda acc, hit: acc + hit.evidence
    )
    hits = transform(_scan(utf8_bytes("text"), model.terms).hits, score_hit)
    return docs.withColumn("toxic_hits", hits).withColumn(
        "toxicity", 1 / (1 + exp(-log_odds))
    )


def _array_literal(items: Sequence[str | float], element_type: str) -> Column:
    """Build an array literal from one string, avoiding a JVM call per element. Values must not contain spaces."""
    return split(lit(" ".join(map(str, items)) or None), " ").cast(
        f"array<{element_type}>"
    )


def _cue_flags() -> np.ndarray:
    """Return an indicator matrix with one row per cue bitmask and one column per cue."""
    return np.arange(2 ** len(CUE_PRIORS))[:, None] >> np.arange(len(CUE_PRIORS)) & 1


def _scan(text: Column, terms: Sequence[Term]) -> Column:
    """Return a struct column with the text's word count (``words``) and lexicon matches (``hits``)."""
    schema = (
        StructType()
        .add("words", "integer")
        .add("hits", ArrayType(StructType.fromDDL(_HIT_FIELDS)))
    )
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def lexicon_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalizer = CharacterNormalizer()
        automaton = LexiconAutomaton(terms)
        for texts in batches:
            chunks = batch_by_size(
                (raw.decode(errors="replace") for raw in values(texts)),
                len,
                CHARACTER_BATCH_SIZE,
            )
            yield pa.array(
                [
                    result
                    for chunk in chunks
                    for result in _find_hits(chunk, normalizer, automaton)
                ],
                arrow_type,
            )

    return lexicon_hits(text)


def _find_hits(
    texts: list[str], normalizer: CharacterNormalizer, automaton: LexiconAutomaton
) -> list[tuple[int, list[tuple]]]:
    codes = normalizer.codes("\n".join(texts))
    starts, ends = word_bounds(codes)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    word_offsets = np.searchsorted(starts, text_starts).tolist()
    word_counts = np.diff(word_offsets).tolist()
    hits: list[dict[tuple, tuple]] = [{} for _ in texts]
    hit_counts: list[Counter[tuple]] = [Counter() for _ in texts]
    quote_bounds: dict[int, list[int]] = {}
    for word_idx, term_idx, edits in automaton.match(codes, starts, ends).tolist():
        row = bisect_right(word_offsets, word_idx) - 1
        if row not in quote_bounds:
            quote_bounds[row] = [
                bound
                for match in QUOTATION_PATTERN.finditer(texts[row])
                for bound in match.span()
            ]
        start = int(starts[word_idx] - text_starts[row])
        end = int(ends[word_idx] - text_starts[row])
        left_context = decode_code_points(
            codes[
                starts[max(word_idx - WINDOW_WORDS, word_offsets[row])] : starts[
                    word_idx
                ]
            ]
        ).split()
        right_context = decode_code_points(
            codes[
                ends[word_idx] : ends[
                    min(word_idx + WINDOW_WORDS, word_offsets[row + 1] - 1)
                ]
            ]
        ).split()
        flags = (
            bisect_right(quote_bounds[row], start) % 2,
            not REPORTING_CUES.isdisjoint(left_context),
            not NEGATION_CUES.isdisjoint(left_context[-NEGATION_WORDS:]),
            not SECOND_PERSON_CUES.isdisjoint(left_context + right_context),
        )
        cue_mask = sum(flag << bit for bit, flag in enumerate(flags))
        normalized_word = decode_code_points(codes[starts[word_idx] : ends[word_idx]])
        hits[row].setdefault(
            (normalized_word, cue_mask),
            (term_idx, edits, cue_mask, word_counts[row], texts[row][start:end], start),
        )
        hit_counts[row][normalized_word, cue_mask] += 1
    return [
        (word_count, [(*hit, hit_counts[row][key]) for key, hit in hits[row].items()])
        for row, word_count in enumerate(word_counts)
    ]


def _word_counts(sample: DataFrame) -> DataFrame:
    """Compute each word's document frequency in toxic and clean documents, ignoring quoted text.

    Documents with the same MinHash of word trigrams form a near-duplicate cluster (``family``) and are counted once.
    Otherwise a heavily duplicated toxic text would make all of its rare words look toxic.
    """

    def extract_vocabulary(rows: Iterator[tuple]) -> Iterator[tuple]:
        normalizer = CharacterNormalizer()
        for text, label, weight in rows:
            words = normalizer.words(
                QUOTATION_PATTERN.sub(" ", text.decode(errors="replace"))
            )
            trigrams = (
                map(" ".join, zip(words, words[1:], words[2:]))
                if len(words) > 2
                else [" ".join(words)]
            )
            minhash = min(map(xxhash.xxh3_64_intdigest, map(str.encode, trigrams))) >> 1
            yield minhash, label, weight, " ".join(dict.fromkeys(words))

    schema = "family bigint, label int, weight double, words string"
    clusters = map_rows(
        sample.select("text", "label", "weight"), extract_vocabulary, schema
    )
    clusters = clusters.groupBy("family", "label", "weight").agg(
        F.max("words").alias("words")
    )
    is_toxic = col("label") == 1
    return (
        clusters.withColumn("word", explode(split("words", " ")))
        .where("word <> ''")
        .groupBy("word")
        .agg(
            count_if(is_toxic).alias("toxic"),
            count_if(~is_toxic).alias("clean"),
            F.sum(col("weight") * (col("label") - MIN_PRECISION)).alias("surplus"),
            F.min(when(is_toxic, col("family"))).alias("first_family"),
            F.max(when(is_toxic, col("family"))).alias("last_family"),
        )
    )


def _mine_terms(sample: DataFrame, max_terms: int) -> list[Term]:
    """Find words and stems that occur mostly in toxic documents, with significance corrected for vocabulary size.

    A stem must have several word forms, none of which accounts for most of its occurrences.
    """
    word_counts = checkpoint_without_stats(_word_counts(sample))
    vocab_size, total_toxic, total_clean = word_counts.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return []
    candidates = (
        word_counts.withColumn("letters", explode(lit([0, *STEM_LENGTHS])))
        .where("letters <= length(word)")
        .groupBy(
            expr("IF(letters > 0, left(word, letters), word) AS text"),
            expr("letters > 0 AS is_stem"),
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("toxic", "clean", "surplus")),
            F.max("toxic").alias("commonest_form"),
            (F.min("first_family") < F.max("last_family")).alias("is_spread"),
        )
        .where(
            "is_spread AND surplus >= 0 AND (NOT is_stem OR 2 * commonest_form < toxic)"
        )
    )
    frequency = col("toxic") + col("clean")
    log_likelihood_ratio = sum(
        col(name)
        * log(
            greatest(col(name), lit(1))
            / (frequency * total / (total_toxic + total_clean))
        )
        for name, total in (("toxic", total_toxic), ("clean", total_clean))
    )
    ranked = (
        candidates.withColumn("evidence", log_likelihood_ratio)
        .where(col("toxic") / total_toxic > col("clean") / total_clean)
        .where(col("evidence") >= float(np.log(vocab_size)))
        .orderBy(desc("evidence"), desc(length("text")), "text", "is_stem")
    )
    terms: list[Term] = []
    for text, is_stem in ranked.select("text", "is_stem").take(max_terms):
        stems = (term.text for term in terms if term.is_stem)
        if not any(
            text.startswith(stem) or is_stem and stem.startswith(text) for stem in stems
        ):
            terms.append(Term(text, is_stem))
    return terms


def _fit_weights(terms: tuple[Term, ...], examples: Sequence[tuple]) -> ToxicityModel:
    """Fit maximum a posteriori (MAP) weights from the priors and each example's label, weight, word count and hits."""
    labels, sample_weights, word_counts = (
        np.array([example[:3] for example in examples], float).reshape(-1, 3).T
    )
    hits = [(row, *hit) for row, example in enumerate(examples) for hit in example[3]]
    rows, term_idx, edits, cue_masks, occurrences = np.array(hits, int).reshape(-1, 5).T
    flags = _cue_flags()[cue_masks]
    is_clean = labels[rows] == 0
    clean_counts = np.full((len(terms), MAX_EDITS + 1), HIT_PSEUDOCOUNT)
    np.add.at(clean_counts, (term_idx, edits), is_clean * occurrences)
    rate_scale = BURSTINESS / max(word_counts[labels == 0].sum(), MIN_CLEAN_WORDS)

    # Leave-one-out: exclude a clean example's own hits from the clean counts, so it is scored like unseen text.
    _, group_ids = np.unique([rows, term_idx, edits], axis=1, return_inverse=True)
    own_counts = is_clean * np.bincount(group_ids, occurrences)[group_ids]
    surprise = np.log1p(
        occurrences
        / (
            (clean_counts[term_idx, edits] - own_counts)
            * rate_scale
            * word_counts[rows]
        )
    )
    priors = (
        np.log(EDIT_PRIORS),
        np.array(list(CUE_PRIORS.values())),
        np.array([BIAS_PRIOR]),
    )
    log_edit_weights, cue_weights, bias = params = [prior.copy() for prior in priors]

    def compute_gradients() -> list[np.ndarray]:
        context_scores = sigmoid(BASE_CONTEXT_PRIOR + flags @ cue_weights)
        evidence = surprise * context_scores * np.exp(log_edit_weights)[edits]
        errors = sample_weights * (
            sigmoid(bias + np.bincount(rows, evidence, len(labels))) - labels
        )
        hit_grads = errors[rows] * evidence
        loss_grads = (
            np.bincount(edits, hit_grads, MAX_EDITS + 1),
            (hit_grads * (1 - context_scores)) @ flags,
            errors.sum(),
        )
        return [
            grad + param - prior
            for grad, param, prior in zip(loss_grads, params, priors)
        ]

    minimize(params, compute_gradients, steps=300, rate=0.1)
    return ToxicityModel(
        terms,
        clean_counts * rate_scale,
        np.exp(log_edit_weights),
        cue_weights,
        float(bias[0]),
    )
