"""Edge-case rows for each input table. All data, including the malformed strings, is synthetic."""

from datetime import datetime, timedelta
from math import inf, nan

_BASE_ARRIVAL_TIME = datetime(2025, 7, 13, 23, 30)
_BASE_TRANSACTION_DT = int((_BASE_ARRIVAL_TIME - datetime(2025, 1, 6)).total_seconds())
_SECONDS_PER_WEEK = 604_800


def _make_transaction(number, second, amount, card, **extra_columns):
    return {
        "transaction_id": number,
        "transaction_dt": second,
        "transaction_amt": amount,
        "card1": card,
        **extra_columns,
    }


def _make_delivery(number, delay_seconds, *transaction_args, **extra_columns):
    received_at = _BASE_ARRIVAL_TIME + timedelta(seconds=delay_seconds)
    return {
        "delivery_id": -number,
        "received_at": received_at,
        **_make_transaction(*transaction_args, **extra_columns),
    }


def _make_prediction(
    number, delay_seconds, version_id, transaction_id, probability, label
):
    return {
        "prediction_id": -number,
        "batch_id": -version_id,
        "item_index": number,
        "scored_at": _BASE_ARRIVAL_TIME + timedelta(seconds=delay_seconds),
        "version_id": version_id,
        "transaction_id": transaction_id,
        "fraud_probability": probability,
        "latency_ms": [nan, inf, -1.0, 0.0, 50.0, None][number % 6],
        "is_fraud": label,
    }


_HISTORY = [
    _make_transaction(
        -1, -1, nan, 1, product_cd="it's", card4=" visa", m1="NA", v1=inf, is_fraud=1
    ),
    _make_transaction(
        -2, 0, -inf, 1, product_cd="\U0001f4b3", card4="unknown", m1="None", v1=-0.0
    ),
    _make_transaction(-3, 0, 0.0, 2, product_cd="￮", card4="back\\slash", is_fraud=2),
    _make_transaction(
        -4, 0, -5.0, 2, product_cd="é", device_info="x" * 5_000, is_fraud=0
    ),
    _make_transaction(-5, _SECONDS_PER_WEEK, 7.0, 2, product_cd="é", is_fraud=1),
    _make_transaction(
        -6, _SECONDS_PER_WEEK + 1, 9.0, 2, product_cd="${user.name}", is_fraud=1
    ),
    _make_transaction(-7, 5, 3.0, None, product_cd="", is_fraud=-1),
    _make_transaction(-8, 6, 1e15, 3, is_fraud=0),
    _make_transaction(-9, 7, 0.01, 3, is_fraud=0),
    _make_transaction(2**63 - 1, 8, 1.0, 4),
]

_FEED = [
    *[
        _make_delivery(
            1, 0, -20, _BASE_TRANSACTION_DT, 10.0, 2, product_cd="NEW", is_fraud=1
        )
    ]
    * 3,
    _make_delivery(2, 0, -20, _BASE_TRANSACTION_DT, 11.0, 5, product_cd="nan"),
    _make_delivery(3, 60, -8, 6, 0.02, 3, is_fraud=0),
    _make_delivery(4, 60, 2**63 - 1, 8, 1.0, None),
    _make_delivery(5, 86_400, -21, _BASE_TRANSACTION_DT, 1_000_000.0, 6),
    _make_delivery(6, 86_400.000001, -22, _BASE_TRANSACTION_DT, 1_000_000.01, 6),
    _make_delivery(7, -300, -23, -1, nan, 7, is_fraud=2),
    _make_delivery(8, 0, -24, None, -1.0, None, v1=-inf),
    _make_delivery(9, 30, -24, _BASE_TRANSACTION_DT, 4.0, 7),
    *[_make_delivery(10, 0, None, None, nan, None, m1="nan")] * 2,
    _make_delivery(11, 200 * 86_400, None, None, None, None),
]

_PREDICTIONS = [
    *[_make_prediction(1, 0, 5, -20, 0.5, 1)] * 2,
    _make_prediction(2, 3_600, 6, -20, 0.49996, 1),
    _make_prediction(3, 3_600.000001, 6, -20, 0.03125, 1),
    _make_prediction(4, -0.000001, 7, -20, 0.8, 0),
    _make_prediction(5, 10, 5, -24, nan, 0),
    _make_prediction(6, 10, 5, None, 1.0, 1),
    _make_prediction(7, 10, 5, -99, 0.0, 1),
    _make_prediction(8, 10, 90, -24, 1.5, 1),
    _make_prediction(9, 10, 91, -24, 0.2, 2),
    _make_prediction(10, 10, 92, -23, 0.9, 1),
]

_EXPORT_FILES = {
    "odd, name=1.csv": [
        'isFraud,"TransactionAmt",Other,card1,DeviceInfo,card1',
        '0,1.5,x,315.0,"a, ""b""",oops',
        '1,"2e1",,3.15e2,5" screen,',
        '0,-.5,,+7,"NA",',
        "2,,,,,",
        ",,,,,",
        ",,only,,,",
        "",
        '0,1,x,7,"never closed,',
        '0,1,x,7,"closed"early,',
        "0,1,x,7",
        "0, 1,x,7,y,",
        "0,1e999,x,7,y,",
        "0,Infinity,x,7,y,",
        "0,1,x,7.5,y,",
        "0,1,x,9223372036854775808,y,",
        "3000000000,1,x,7,y,",
    ],
    "no_cards.csv": ["TransactionDT,TransactionAmt", "-1,2", "-1,2", "nan,N/A"],
    "header_only.csv": ["TransactionID"],
}

_REQUEST_BODIES = [
    (
        "/predict",
        '{"TransactionAmt": "1e6", "TransactionHour": 3.0, "ProductCD": null, "C1": null, "V3": 9}',
    ),
    (
        "/predict",
        '{"TransactionAmt": 5, "ProductCD": "\\u00e9", "card4": "null", "amt_per_card": null}',
    ),
    (
        "/predict",
        ' {"TransactionAmt": 5, "ProductCD": "", "card4": "a\\"b\\\\", "extra": {"TransactionAmt": -1}} ',
    ),
    (
        "/predict",
        '{"TransactionAmt": 0, "TransactionDay": 7, "TransactionHour": 1.5, "card4": 4, "V1": true}',
    ),
    (
        "/predict",
        '{"TransactionAmt": " 5", "card1": [1], "V2": "NaN", "transaction_count_per_card": 1e30}',
    ),
    ("/predict", '{"transactionamt": 5}'),
    ("/predict", '{"TransactionAmt": 5} trailing'),
    ("/predict", "{'TransactionAmt': 5}"),
    ("/predict", '[{"TransactionAmt": 5}]'),
    ("/predict", None),
    (
        "/predict/batch",
        '{"transactions": [{"TransactionAmt": 5}, {"TransactionAmt": 5}]}',
    ),
    (
        "/predict/batch",
        '{"transactions": [{"TransactionAmt": 5}, null, 7, "{}", {"TransactionAmt": null}]}',
    ),
    ("/predict/batch", '{"transactions": []}'),
    ("/predict/batch", '{"transactions": "[{}]"}'),
    ("/predict/batch", '{"transactions": [{"TransactionAmt": 5}'),
    ("/health", '{"TransactionAmt": 5}'),
]

_VERSIONS = [
    ("Card_Risk", 99, "Production", "odd"),
    ("spare", 2, "None", None),
    ("spare", 3, "Production", "gone"),
]
_RUNS = [
    (
        "odd",
        '{"a": {"b": null, "c": "7", "d": [1], "e": false, "f": 1e2}, "g": 1}',
        '{"roc_auc": "1", "f1_score": 1}',
    ),
    ("cut", '{"a": {"b": 1}', "[1]"),
]

EDGE_CASE_ROWS = {
    "card_transactions": _HISTORY,
    "live_transactions": _FEED,
    "prediction_log": _PREDICTIONS,
    "export_lines": [
        {
            "line_id": -100 * file_index - number,
            "file_name": name,
            "line_no": 10 * number,
            "line_text": text,
        }
        for file_index, (name, lines) in enumerate(_EXPORT_FILES.items())
        for number, text in enumerate(lines, 1)
    ],
    "score_requests": [
        {
            "request_id": -number,
            "received_at": _BASE_ARRIVAL_TIME,
            "endpoint_path": path,
            "request_body": body,
        }
        for number, (path, body) in [
            *enumerate(_REQUEST_BODIES, 1),
            *enumerate(_REQUEST_BODIES, 1),
        ]
    ],
    "model_versions": [
        dict(
            zip(("model_name", "version_no", "current_stage", "run_id"), row),
            version_id=-number,
            created_at=_BASE_ARRIVAL_TIME,
        )
        for number, row in enumerate(_VERSIONS, 1)
    ],
    "training_runs": [
        dict(
            zip(("run_id", "params_json", "metrics_json"), row),
            started_at=_BASE_ARRIVAL_TIME,
            run_status="FAILED",
        )
        for row in _RUNS
    ],
}
