"""Small input tables full of edge cases that are rare in real data.

All data here, including the corrupted manifests and CSV lines, is synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from gapfold.phone_use import (
    AGE,
    BASELINE_RUN_ID,
    CORE_COLUMNS,
    IMPUTER_RUN_ID,
    LABEL,
    BEST_RUN_ID,
    BLEND_PARTNER_RUN_ID,
    SLEEP,
    SPEC,
)
from gapfold.sources.tables import LATENT_COLUMNS, RECONSTRUCTION_COLUMNS

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 1, 1, tzinfo=UTC)

# One id appears in both tables, and the int64 minimum and maximum are included.
TRAIN_IDS = [-(2**63), -7, *range(150), 2**63 - 1]
TEST_IDS = [149, *range(1000, 1030)]

NUMBERS = [
    None,
    NAN,
    0.0,
    -0.0,
    -1.0,
    -2.5,
    1e-13,
    0.5,
    1.0,
    1.0,
    2.25,
    3.0,
    7.75,
    12.0,
    1e6,
]
# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
TEXTS = [
    None,
    "",
    " ",
    "nan",
    "None",
    "<NA>",
    "__MISSING__",
    "Yes",
    "Yes",
    "yes",
    " Yes ",
    "\tNone\n",
]
TEXTS += [
    "it's",
    "a\\b",
    "${x}",
    'say "hi", twice',
    "～",
    "\U0001f600",
    "é",
    "é",
    "long " * 400,
]
SCORES = [0.0, 1.0, 0.25, 0.5, 0.5, 0.5, 0.75, 2**-30, 0.5 + 2**-40]


def _make_respondent_rows(rng, ids):
    rows = [
        {"id": id, LABEL: rng.randint(0, 1)}
        | {name: rng.choice(NUMBERS) for name in SPEC.numeric}
        | {name: rng.choice(TEXTS) for name in SPEC.categorical}
        | {AGE: rng.choice([None, NAN]), SLEEP: rng.choice([None, 7.1])}
        for id in ids
    ]
    rows[3] = {"id": ids[3], LABEL: 1}
    rows[4]["gender"] = f"only in row {ids[4]}"
    return rows


def _add_load_errors(rows):
    overrides = [
        *[{}, {"id": None}, {"id": 77_777}] * 2,
        {LABEL: None},
        {LABEL: 2},
        {AGE: -INF},
    ]
    loaded_rows = [*rows[2:], *[rows[5] | override for override in overrides]]
    return [
        row | {"record_no": 7 * index % 1009} for index, row in enumerate(loaded_rows)
    ]


def _assign_fold(id, random_state=42):
    """Return the fold for an id. Fold 3 is left empty for random state 42."""
    return [0, 1, 2, 4, 0, 0][id % 6] if random_state == 42 else id % 5


def _make_fold_assignments():
    rows = [("classifier", 42, id, _assign_fold(id)) for id in TRAIN_IDS if id != 11]
    rows += [("classifier", 7, id, _assign_fold(id, 7)) for id in TRAIN_IDS]
    rows += [("imputer", 42, id, _assign_fold(id)) for id in TRAIN_IDS if id != 11]
    rows += [
        ("renumbered", 42, id, 4 - _assign_fold(id)) for id in [*TRAIN_IDS[5:], 5000]
    ]
    return rows + [("strangers", -1, 6000, 2)]


def _make_run_predictions(rng, labels):
    def make_run(run_id, oof_ids, test_ids=(), scores=SCORES):
        rows = [
            (run_id, "oof", id, labels.get(id), rng.choice(scores)) for id in oof_ids
        ]
        return rows + [
            (run_id, "test", id, None, rng.choice(scores)) for id in test_ids
        ]

    ids_with_unknown = [*TRAIN_IDS, 5000]
    rows = make_run(BEST_RUN_ID, ids_with_unknown, TEST_IDS)
    rows += make_run(
        BLEND_PARTNER_RUN_ID,
        ids_with_unknown,
        TEST_IDS,
        [step / 64 for step in range(65)],
    )
    rows += make_run("constant", TRAIN_IDS, TEST_IDS, [0.1])
    rows += make_run("signed zeros", TRAIN_IDS, TEST_IDS[1:], [0.0, -0.0, 1.0])
    rows += make_run("not-finite", TRAIN_IDS, TEST_IDS, [*SCORES, NAN, INF, -INF])
    rows += make_run("out-of-range", TRAIN_IDS[:-1], TEST_IDS, [-0.5, 0.5, 1.5, 3.0])
    rows += make_run(
        "gap at 64", TRAIN_IDS[:64] + TRAIN_IDS[128:], [*TEST_IDS, *range(7000, 7009)]
    )
    rows += make_run("one/row=%", TRAIN_IDS[70:71], TEST_IDS)
    rows += make_run("strangers", [6000, 6001], [6002])
    rows += [("flipped", "oof", id, 1 - labels[id], 0.5) for id in TRAIN_IDS[:9]]
    return rows + rows[::7] + rows[:1] * 400


def _fold_predictions(rng):
    def make_run(
        run_id,
        states=(42,),
        folds=range(5),
        ids=TRAIN_IDS,
        test_ids=TEST_IDS,
        hour=5,
        scores=SCORES,
    ):
        written_at = START + timedelta(hours=hour)
        return [
            (run_id, state, fold, split, id, rng.choice(scores), written_at)
            for state in states
            for fold in folds
            for split, split_ids in (
                ("valid", [id for id in ids if _assign_fold(id, state) == fold]),
                ("test", test_ids),
            )
            for id in split_ids
        ]

    assigned_ids = [id for id in TRAIN_IDS if id != 11]
    rows = make_run(BASELINE_RUN_ID) + make_run(
        BASELINE_RUN_ID, hour=1, ids=[*TRAIN_IDS, 5000], scores=[NAN]
    )
    rows += (
        make_run("three-seeds", states=(42, 7, -3))
        + make_run("challenger")
        + make_run("not-finite", scores=[*SCORES, INF, NAN])
    )
    rows += make_run("test rewritten") + make_run(
        "test rewritten", folds=[0], ids=[], hour=9
    )
    rows += make_run("sample", states=[7], ids=TRAIN_IDS[10:40], test_ids=[])
    rows += (
        make_run("stranger", ids=[*TRAIN_IDS, 5000])
        + make_run("short", folds=[0, 1])
        + make_run("no manifest")
        + make_run("cut off")
    )
    rows += make_run("twice", states=(42, 7), ids=TRAIN_IDS[1:])
    rows += [
        (
            "twice",
            42,
            fold,
            "valid",
            TRAIN_IDS[0],
            0.25 * fold,
            START + timedelta(hours=5),
        )
        for fold in (0, 1)
    ]
    rows += make_run("half a test", folds=range(4)) + make_run(
        "half a test", folds=[4], test_ids=TEST_IDS[:9]
    )
    rows += make_run("resumable", folds=[0, 1, 3], ids=assigned_ids) + make_run(
        "resumable", folds=[2], ids=[2]
    )
    rows += make_run("blocked", folds=[0], ids=assigned_ids, scores=[NAN]) + make_run(
        "blocked", folds=[1], ids=assigned_ids[9:]
    )
    for trial in range(5):
        rows += make_run(
            f"trial{trial}",
            ids=TRAIN_IDS[:50],
            test_ids=[],
            scores=[0.5] if trial < 3 else SCORES,
        )
    return rows + rows[::9] + rows[:1] * 400


def _make_manifests():
    def make_manifest(slug, status="completed", **overrides):
        return json.dumps(
            {"slug": slug, "status": status, "random_states": [42], "n_splits": 5}
            | overrides,
            indent=1,
        )

    valid_manifest = make_manifest("fine-dev")
    manifests = {
        BEST_RUN_ID: make_manifest(
            "lead-final", random_states=[42, 7], git_sha="", duration_seconds=3
        ),
        BLEND_PARTNER_RUN_ID: make_manifest(
            "blend-rank", source_runs=["a", "b"], random_states=[], n_splits=None
        ),
        BASELINE_RUN_ID: valid_manifest,
        "challenger": f"  {valid_manifest}\n",
        "three-seeds": make_manifest("trees-candidate2", random_states=[42, 7, -3]),
        "not-finite": make_manifest("trees-candidate01"),
        "sample": make_manifest("trees-candidate2", random_states=[7]),
        "stranger": make_manifest("trees-candidate"),
        "twice": make_manifest("twice-dev", random_states=[42, 7]),
        "short": make_manifest("short-dev"),
        "test rewritten": make_manifest("dev"),
        "half a test": make_manifest(None),
        "constant": make_manifest("probe", only_fold=0),
        "out-of-range": make_manifest("quick-smoke"),
        "one/row=%": make_manifest("blend"),
        "gap at 64": "{}",
        "resumable": make_manifest(
            "x",
            "interrupted",
            completed_folds=[f"state42-fold{fold}" for fold in (0, 1, 3)],
        ),
        "blocked": make_manifest(
            "x", "failed", completed_folds=[f"state42-fold{fold}" for fold in (0, 1, 2)]
        ),
        "nothing listed": make_manifest(
            "x", "running", random_states=[42, 9], completed_folds=None
        ),
        "cut off": valid_manifest[:-1],
        "signed zeros": valid_manifest + " trailing",
        "doubled": valid_manifest + valid_manifest,
        "flipped": valid_manifest.replace('"', "'"),
        "empty": "",
    }
    for trial in range(6):
        params = {"depth": trial, "learning_rate": 1} if trial else None
        status = "failed" if trial == 4 else "completed"
        manifests[f"trial{trial}"] = make_manifest(
            "trial", status, study="s", trial_number=trial // 2, params=params
        )
    return list(manifests.items())


def _make_reconstruction_cells(rng):
    rows = []
    for run_id, fields in (
        (IMPUTER_RUN_ID, CORE_COLUMNS),
        ("constant", CORE_COLUMNS[:2]),
        ("no guesses", CORE_COLUMNS[:1]),
    ):
        for id in [*TRAIN_IDS[:90], 5000]:
            for repeat in range(2):
                masked_fields = rng.sample(fields, rng.randint(1, min(3, len(fields))))
                mask = "".join(
                    "0" if name in masked_fields else "1" for name in CORE_COLUMNS
                )
                for name in masked_fields:
                    y_true = (
                        0.1
                        if name == CORE_COLUMNS[4]
                        else rng.choice([0.0, 0.0, 1.5, 4.0, 9.25])
                    )
                    noisy_pred = rng.choice(
                        [y_true, y_true + 0.5, y_true - 2, y_true + 1, None, NAN, INF]
                    )
                    y_pred = {IMPUTER_RUN_ID: noisy_pred, "constant": 0.3}.get(run_id)
                    rows.append(
                        (
                            run_id,
                            _assign_fold(id),
                            id,
                            repeat,
                            name,
                            y_true,
                            y_pred,
                            0.1,
                            mask,
                        )
                    )
    return rows + rows[::5]


def _make_ledger_and_events(rng):
    notes = [
        None,
        "",
        " padded ",
        'line\nbreak, "quoted" \\',
        "windows\r\nline",
        "lone\rreturn",
        "#再確認",
        "null",
    ]
    run_ids = [
        BEST_RUN_ID,
        BASELINE_RUN_ID,
        "cut off",
        "#hash",
        *[f"old{index}" for index in range(12)],
    ]
    ledger = [
        {
            "run_id": run_id,
            "model": rng.choice(["", "trees"]),
            "random_states": "42,7",
            "folds": 5,
            "desk": "gone",
        }
        | {
            "oof_auc_mean": rng.choice([None, 0.1 + 0.2, 1e-7]),
            "public_lb": rng.choice([None, 0.9]),
        }
        | {"notes": notes[index % len(notes)]}
        for index, run_id in enumerate(run_ids)
    ]
    events = [
        (
            event_no,
            rng.choice([BEST_RUN_ID] * 6 + run_ids[:-1] + ["unknown"]),
            rng.choice(["built", "scored"]),
            START + timedelta(days=rng.randint(0, 6)),
            rng.choice([None, "", "a.csv", "A.csv", f"{event_no}.csv"]),
            rng.choice([None, event_no / 1000]),
            rng.choice([None, None, event_no / 2000]),
            rng.choice([None, "", f"note {event_no}"]),
        )
        for event_no in range(160)
    ]
    return ledger, events + events[::4]


VALID_ANSWERS = "30,5.5,1,1,2,7,40,20,6,Male,Low,No"


def make_delivery(
    train=("1,{},1", "2,{},0"), test=("7,{}", "8,{}"), template=("7,0.5", "8,0.5")
) -> dict[str, list]:
    """Return the lines of a delivery's three CSV files; ``{}`` is a placeholder for twelve valid feature values."""
    features = ",".join(SPEC.raw)
    files = {
        "train.csv": [f"id,{features},{LABEL}", *train],
        "test.csv": [f"id,{features}", *test],
        "sample_submission.csv": [f"id,{LABEL}", *template],
    }
    return {
        name: [line and line.replace("{}", VALID_ANSWERS) for line in lines]
        for name, lines in files.items()
    }


def delivery_lines(deliveries: dict[int, dict]) -> list[tuple]:
    return [
        (delivery_no, name, line_no, text)
        for delivery_no, files in deliveries.items()
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_deliveries():
    valid_edge_case_lines = [
        '+1,1e2,.5,5.,-0,"3",NA,"n/a",<NA>,,"a ""b"", c", x ,"",1.0',
        None,
        "",
        '"-9223372036854775808",1,1,1,1,1,1,1,1,1,NONE,"None",'
        + '"'
        + 'long, ""text"" ' * 2000
        + '",0e0',
    ]
    malformed_lines = [
        "1,{}",
        "2,{},1,1",
        "1.0,{},1",
        "9223372036854775808,{},1",
        "3,{},yes",
        " 4,{},1",
        " ",
    ]
    malformed_lines += [
        f"5,{number},1,1,1,1,1,1,1,1,a,b,c,1"
        for number in ("1d", "Infinity", "+inf", "0x1", "1e", ".", "1 ")
    ]
    infinite_value_lines = [
        f"{id},{number},inf,1,1,1,1,1,1,1,a,b,c,1"
        for id, number in enumerate(["1", "-inf", "1e999"])
    ]
    variants = [
        make_delivery() | {"notes.txt": ["hi"]},
        make_delivery(
            train=valid_edge_case_lines,
            test=["", "7,{}", None, "8,{}"],
            template=["+7,", "08,inf"],
        ),
        make_delivery(train=[], test=[], template=[]),
        make_delivery(train=malformed_lines, template=["7,half", "8,0.5,1"]),
        make_delivery(
            train=[
                "NA,{},1",
                ",{},1",
                "1,{},1",
                "01,{},2",
                "1,{},",
                "2,{},0.5",
                "3,{},inf",
            ]
        ),
        make_delivery(train=infinite_value_lines),
        make_delivery(template=["8,0.5", "7,0.5"]),
        make_delivery(template=["7,0.5"]),
        make_delivery(template=["7,0.5", "9,0.5"]),
        make_delivery(test=["7,{}", "7,{}"], template=["7,0.5", "7"]),
        make_delivery() | {"train.csv": []},
        make_delivery() | {"test.csv": ["ID,age", "7,1", "8,1"]},
        make_delivery() | {"train.csv": [None, *make_delivery()["train.csv"]]},
        {"readme.md": ["nothing here"]},
    ]
    return delivery_lines(dict(enumerate(variants)))


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(11)
    train = _make_respondent_rows(rng, TRAIN_IDS)
    ledger, events = _make_ledger_and_events(rng)
    encoder_keys = [(id, 0) for id in [*TRAIN_IDS[2:100], 5000]] + [
        (id, fold) for id in TEST_IDS[:-1] for fold in range(5)
    ]
    encoder_columns = LATENT_COLUMNS + RECONSTRUCTION_COLUMNS
    tables = {
        "survey_train": train,
        "survey_test": _make_respondent_rows(rng, TEST_IDS),
        "submission_template": [
            (id, 500 - 3 * index, None) for index, id in enumerate(TEST_IDS)
        ],
        "delivery_lines": _make_deliveries(),
        "fold_assignments": _make_fold_assignments(),
        "fold_predictions": _fold_predictions(rng),
        "run_predictions": _make_run_predictions(
            rng, {row["id"]: row[LABEL] for row in train}
        ),
        "reconstruction_cells": _make_reconstruction_cells(rng),
        "encoder_outputs": [
            (*key, *(rng.uniform(-3, 9) for _ in encoder_columns))
            for key in encoder_keys
        ],
        "run_manifests": _make_manifests(),
        "experiment_ledger": ledger,
        "ledger_events": events,
    }
    tables |= {
        f"unchecked_{split}": _add_load_errors(tables[f"survey_{split}"])
        for split in ("train", "test")
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
