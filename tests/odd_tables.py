"""Small tables of edge-case rows. All data is synthetic, including the malformed strings.

Each table is skewed so that one key holds about a third of the rows. Timestamps and scores cover every boundary.
"""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan, nextafter

from riskloom.diabetes import SURVEY_COLUMN_SPECS, SURVEY_COLUMNS, FEATURES
from riskloom.settings import DEFAULT_GRIDS

NOW = datetime(2025, 1, 1)
MICROSECOND = timedelta(microseconds=1)
FEATURE_TTL = timedelta(days=3650)
EDGE_CASE_NUMBERS = (None, nan, inf, -inf, -0.0, 0.0, 99.0, -1.0, 0.5)

# Includes a pre-epoch timestamp and one in the US daylight saving time gap.
BOUNDARY_TIMESTAMPS = (
    NOW,
    NOW - FEATURE_TTL,
    *(datetime(2024, month, 1) for month in (1, 4, 7, 9, 11)),
    datetime(2024, 1, 1) - FEATURE_TTL,
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(2026, 6, 1),
)


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    history = _generate_feature_history(rng)
    return {
        "survey_lines": _generate_survey_lines(rng),
        "survey_rows": _generate_survey_rows(rng),
        "feature_history": history,
        "diagnoses": _generate_diagnoses(rng),
        "online_store": _generate_online_store(rng, history),
        "feature_pushes": _generate_feature_pushes(rng),
        "training_rows": _generate_training_rows(rng),
        "model_scores": _generate_model_scores(rng),
        "model_versions": _generate_model_versions(rng),
        "score_requests": _generate_score_requests(rng),
        "metric_pushes": _generate_metric_pushes(rng),
        "metric_samples": _generate_metric_samples(rng),
    }


def _with_duplicates(rng, rows):
    rows = [*rows, *rng.choices(rows, k=len(rows) // 8), *[rows[0]] * (len(rows) // 4)]
    rng.shuffle(rows)
    return rows


def _inject_edge_cases(rng, values, rate=0.03):
    if rng.random() < rate:
        return {name: rng.choice((None, nan)) for name in values}
    return {
        name: rng.choice(EDGE_CASE_NUMBERS) if rng.random() < rate else value
        for name, value in values.items()
    }


def _random_answers(rng):
    return {
        spec.name: float(rng.randint(spec.lower, min(spec.upper, 45)))
        for spec in SURVEY_COLUMN_SPECS
    }


def _features(rng, edge_case_rate=0.04):
    return _inject_edge_cases(
        rng, {name: rng.randint(0, 30) / 10 for name in FEATURES}, edge_case_rate
    )


def _random_patient_id(rng):
    return 1 if rng.random() < 1 / 3 else rng.randint(-5, 120)


def _random_timestamp(rng):
    offset = rng.choice((0, 0, 0, 1, -1, 400_000, rng.randint(-(10**13), 10**13)))
    return rng.choice(BOUNDARY_TIMESTAMPS) + offset * MICROSECOND


def _generate_survey_rows(rng):
    repeated_answers, rows = _random_answers(rng), []
    for i in range(400):
        answers = (
            repeated_answers
            if rng.random() < 1 / 3
            else _inject_edge_cases(rng, _random_answers(rng))
        )
        rows.append(
            {
                **answers,
                "stroke": rng.choice((0.0, -0.0)),
                "anyhealthcare": None,
                "row_no": 3 * i - 7,
            }
        )
    rows[0] |= {"age": inf, "bmi": 20.0, "highbp": 0.0, "highchol": 0.0}
    rng.shuffle(rows)
    return rows


def _generate_survey_lines(rng):
    fields = (
        "",
        " 1 ",
        '"0"',
        "1e0",
        "+.5",
        "1.",
        "-0",
        "1e999",
        "0x1",
        "1d",
        "NaN",
        "٣",
        "\t1",
        "1\n",
        "yes",
        ".",
    )

    def make_line(columns, noise_rate):
        answers = _random_answers(rng)
        return ",".join(
            (
                rng.choice(fields)
                if rng.random() < noise_rate
                else str(answers.get(name, 7))
            )
            for name in columns
        )

    header = ",".join(SURVEY_COLUMNS)
    valid_line = make_line(SURVEY_COLUMNS, 0)
    drifted_columns = [
        "bmi",
        "",
        "Age",
        "é",
        "bmi",
        "Zip",
        "Zip",
        *reversed(SURVEY_COLUMNS[8:]),
    ]
    files = [
        [
            header,
            *(make_line(SURVEY_COLUMNS, 0.1) for _ in range(90)),
            header,
            "",
            ' ""\r',
            ",",
            "1,0",
            valid_line + ",",
        ],
        [header, *(make_line(SURVEY_COLUMNS, 0) for _ in range(20)), ""],
        [header],
        [header, valid_line, valid_line.replace(".0", "")],
        [header, valid_line, valid_line + ",1"],
        [
            "\N{BOM}" + ",".join(f' "{name}"' for name in SURVEY_COLUMNS) + "\r",
            valid_line + "\r",
        ],
        [
            ",".join(drifted_columns),
            *(make_line(drifted_columns, 0.1) for _ in range(20)),
        ],
        ["", "1", "2", "1,2"],
    ]
    return [
        {"file_id": file_id, "line_no": 2 * line_index + file_id, "line_text": text}
        for file_id, lines in enumerate(files)
        for line_index, text in reversed(list(enumerate(lines)))
    ]


def _generate_feature_history(rng):
    rows = []
    for write_id in rng.sample(range(-50, 5000), 450):
        event_time = _random_timestamp(rng)
        written_at = event_time + timedelta(days=rng.choice((0, 0, 1, 90)))
        key = {"write_id": write_id, "patient_id": _random_patient_id(rng)}
        rows.append(
            {
                **key,
                "event_timestamp": event_time,
                "written_at": written_at,
                **_features(rng),
            }
        )
    return _with_duplicates(rng, rows)


def _generate_diagnoses(rng):
    rows = [
        {
            "diagnosis_id": diagnosis_id,
            "patient_id": rng.choice((None, 500, *[_random_patient_id(rng)] * 6)),
            "event_timestamp": rng.choice((None, *[_random_timestamp(rng)] * 9)),
            "diabetes_012": rng.choice((None, 0, 0, 1, 2, 9, -1)),
        }
        for diagnosis_id in range(300)
    ]
    return _with_duplicates(rng, rows)


def _generate_online_store(rng, history):
    sorted_history = sorted(
        history, key=lambda row: (row["event_timestamp"], row["write_id"])
    )
    latest_by_patient = {
        row["patient_id"]: row
        for row in sorted_history
        if row["event_timestamp"] <= NOW
    }
    rows = []
    for patient_id in (1, *rng.sample(range(2, 125), 112)):
        random_row = {
            "patient_id": patient_id,
            "event_timestamp": _random_timestamp(rng),
            **_features(rng, 0.06),
        }
        synced_row = latest_by_patient.get(patient_id, random_row)
        rows.append(rng.choice((random_row, synced_row, {**synced_row, "bmi": 77.0})))
    return rows


def _generate_feature_pushes(rng):
    invalid_timestamps = (
        None,
        "2024-02-30T00:00:00",
        "2024-08-01 09:30:00",
        "2024-08-01T24:00:00",
        "2024-8-1T09:30:00",
    )
    invalid_timestamps += (
        "2024-08-01T09:30:00Z",
        "2024-08-01T09:30:60",
        " 2024-08-01T09:30:00",
        "2024-08-01T09:30:00.5",
    )

    def make_payload(size, view="diabetes_features", omit=None, **overrides):
        timestamps = [
            _random_timestamp(rng).isoformat(timespec="seconds") for _ in range(size)
        ]
        columns = {
            "patient_id": [
                rng.choice((None, *[_random_patient_id(rng)] * 9)) for _ in timestamps
            ],
            "event_timestamp": [
                rng.choice(invalid_timestamps) if rng.random() < 0.2 else ts
                for ts in timestamps
            ],
            **{
                name: [rng.choice((None, 1, 0.1, -2.5e3)) for _ in timestamps]
                for name in FEATURES
            },
            **overrides,
        }
        columns.pop(omit, None)
        return json.dumps(
            {"df": columns, "feature_view_name": view, "note": {"ignored": [1, "x"]}}
        )

    valid = make_payload(
        2, patient_id=[7, 8], event_timestamp=["2030-01-01T00:00:00"] * 2
    )
    payloads = [make_payload(size) for size in (3, 0, 1, 2, 5, 9, 150)]
    payloads += [
        f" {valid}\n",
        make_payload(2, extra=["x"]),
        make_payload(2, view="other"),
        make_payload(2, omit="age"),
    ]
    payloads += [
        make_payload(2, bmi=invalid)
        for invalid in (
            [1],
            [1, "2"],
            ["NaN", 1],
            [True, 1],
            [[1], 2],
            [nan, 1],
            5,
            None,
        )
    ]
    payloads += [
        make_payload(2, bmi=["", 1]),
        make_payload(2, bmi={"a": 1}),
        make_payload(2, healthriskscore=["x", 1]),
    ]
    payloads += [
        make_payload(2, patient_id=[1.5, 2]),
        make_payload(2, patient_id=["1", 2]),
    ]
    payloads += [
        make_payload(2, event_timestamp=[invalid, "2024-08-01T09:30:00"])
        for invalid in (20240801, True, {})
    ]
    payloads += [
        None,
        "",
        "null",
        "7",
        "{}",
        valid[:-1],
        valid[:90],
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    payloads += [valid + suffix for suffix in (" x", "]", "}", ",", f",{valid}", valid)]
    rows = [
        {"push_id": push_id, "received_at": NOW, "payload": payload}
        for push_id, payload in enumerate(payloads)
    ]
    return _with_duplicates(rng, rows)


def _generate_training_rows(rng):
    repeated_values = {**_features(rng, 0), "diabetes_012": 2.0}
    rows = []
    for i in range(400):
        label = rng.choice((None, nan, inf, 1.0, 2.0, 9.0, 0.5, *[0.0] * 14))
        values = (
            repeated_values
            if i % 15 == 0
            else {**_features(rng, 0.005), "diabetes_012": label}
        )
        categories = {
            "bmi_cat": rng.choice(
                (None, "", "Obese", "obese", " Obese", "Übergewicht", "肥満", "😀", "￮")
            ),
            "age_cat": rng.choice((None, "Old", "it's `old`", 'a"b\\')),
        }
        rows.append(
            {
                "patient_id": 7 * i - 70,
                "event_timestamp": NOW,
                **values,
                **categories,
                "stroke": 0.1,
            }
        )
    return rows


def _generate_model_scores(rng):
    def random_score():
        threshold = rng.randint(0, 100) / 100
        return rng.choice(
            (
                threshold,
                threshold,
                nextafter(threshold, 0),
                rng.random(),
                0.4,
                0.5,
                rng.choice(EDGE_CASE_NUMBERS),
            )
        )

    def random_class_probs():
        probs = [rng.randint(0, 20) / 20 for _ in range(3)]
        return rng.choice(
            (
                *[probs] * 12,
                None,
                [],
                probs[:2],
                [*probs, 0.0],
                [nan, 0.5, 0.5],
                [0.1, None, 0.2],
            )
        )

    rows = []
    for _ in range(1200):
        run_id = 1 if rng.random() < 1 / 3 else rng.randint(2, 30)
        labels = (0,) if run_id % 7 == 0 else (0, 0, 0, 0, 1, 1, 1, 2, None)
        rows.append(
            {
                "run_id": run_id,
                "model_name": (
                    "decision_tree"
                    if run_id == 1
                    else rng.choice((*DEFAULT_GRIDS, "Zeta", "alpha"))
                ),
                "data_split": rng.choice(
                    ("train", "train", "test", "test", "test", "Test")
                ),
                "patient_id": rng.choice((None, _random_patient_id(rng))),
                "true_class": rng.choice(labels),
                "score": (
                    None
                    if run_id % 4 == 0
                    else rng.random() / 1e9 if run_id == 5 else random_score()
                ),
                "class_probs": random_class_probs() if run_id % 4 < 2 else None,
            }
        )
    return _with_duplicates(rng, rows)


def _generate_model_versions(rng):
    def make_tree(tree_no, node_no=0, depth=0):
        node = {"tree_no": tree_no, "node_no": node_no}
        if depth == 4 or rng.random() < 0.2:
            return [{**node, "leaf_value": rng.random() * 0.8}]
        left, right = 10 * node_no + 7, 10 * node_no + 3
        split = {
            "feature": rng.choice(FEATURES),
            "cut": rng.randint(0, 30) / 10,
            "low_node": left,
            "high_node": right,
        }
        return [
            *make_tree(tree_no, left, depth + 1),
            {**node, **split},
            *make_tree(tree_no, right, depth + 1),
        ]

    def make_version(name, version, kind):
        terms = [
            {"feature": f, "centre": 1.5, "spread": 0.9, "weight": rng.gauss(0, 0.3)}
            for f in FEATURES[::-2]
        ]
        nodes = [node for tree_no in (9, 2, 5) for node in make_tree(tree_no)]
        definition = (
            {"terms": terms, "nodes": []}
            if kind == "linear"
            else {"terms": [], "nodes": nodes}
        )
        metadata = {
            "model_name": name,
            "model_version": str(version),
            "created_at": _random_timestamp(rng),
            "model_kind": kind,
        }
        return {**metadata, "intercept": rng.gauss(-1, 0.3), **definition}

    return [
        *(
            make_version("diabetes_random_forest", version, "forest")
            for version in (3, 12, 9)
        ),
        make_version("diabetes_boosted_trees", 1, "boosted"),
        make_version("diabetes_logistic_regression", 3, "linear"),
        make_version("a/b=c: 100%", 7, "linear"),
    ]


def _generate_score_requests(rng):
    model_names = (
        None,
        None,
        None,
        "diabetes_boosted_trees",
        "diabetes_logistic_regression",
        "Diabetes_random_forest",
        "",
    )
    rows = []
    for request_id in range(200):
        patient_ids = [
            _random_patient_id(rng) for _ in range(rng.choice((1, 1, 1, 2, 3, 40)))
        ]
        rows.append(
            {
                "request_id": request_id,
                "received_at": _random_timestamp(rng),
                "model_name": rng.choice(model_names),
                "model_version": rng.choice(
                    (*[None] * 5, "", "LATEST", "3", "9", "03", "latest ")
                ),
                "patient_ids": rng.choice(
                    (*[patient_ids] * 12, None, [], [1, None], [1] * 30)
                ),
            }
        )
    return _with_duplicates(rng, rows)


def _generate_metric_labels(rng):
    return {
        "job_name": rng.choice(("train", "train", "Train")),
        "site": rng.choice(("main", "main", "main", "", "far")),
        "model_name": rng.choice((None, "", "forest")),
    }


def _generate_metric_pushes(rng):
    raw_values = (
        "1",
        " -2.5e3 ",
        ".5",
        "7.",
        "1e999",
        "NaN",
        "-nan",
        "+Inf",
        "-INFINITY",
        None,
        "",
        "0,75",
        "12s",
        "1f",
    )
    raw_values += ("\t1", "1_0", "infinit", "１")
    rows = []
    for push_id in range(120):
        entries = range(rng.choice((0, 2, 6, 9)))
        metrics = [
            {
                "metric_name": rng.choice((None, *"abc")),
                "value_text": rng.choice(raw_values),
            }
            for _ in entries
        ]
        rows.append(
            {
                "push_id": push_id,
                "pushed_at": rng.choice(BOUNDARY_TIMESTAMPS),
                **_generate_metric_labels(rng),
                "metrics": metrics,
            }
        )
    return _with_duplicates(rng, rows)


def _generate_metric_samples(rng):
    rows = []
    for _ in range(300):
        age_minutes = rng.choice(
            (
                0,
                5,
                360,
                364,
                365,
                1440,
                1440,
                10_080,
                10_080,
                rng.randint(-3, 20),
                rng.random(),
            )
        )
        rows.append(
            {
                "metric_name": rng.choice(
                    ("job_duration_seconds", "job_last_success_timestamp", "rows")
                ),
                **_generate_metric_labels(rng),
                "site": rng.choice(("main", f"site {rng.randint(1, 40)}")),
                "sampled_at": NOW
                - timedelta(minutes=age_minutes)
                + rng.choice((0, 0, 1, -1)) * MICROSECOND,
                "metric_value": rng.choice((*EDGE_CASE_NUMBERS, rng.random())),
            }
        )
    return _with_duplicates(rng, rows)
