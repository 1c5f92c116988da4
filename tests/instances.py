"""Builders for small test instances. All data is synthetic; malformed JSON and invalid IDs are intentional."""

from __future__ import annotations

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscan.sources.schemas import TABLES

NAN = float("nan")


def write_rows(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write rows to a single Parquet file using the table's schema. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
        ),
        path,
    )
    return str(path)


def write_instance(folder: Path, **tables: list[dict]) -> str:
    """Write all tables of an instance to `folder`. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def with_index_fields(image: dict) -> dict:
    """Return an `image_files` row with the `byte_count` and `sha256` index fields added."""
    if (content := image["content"]) is None:
        return image | {"byte_count": None, "sha256": None}
    return image | {
        "byte_count": len(content),
        "sha256": hashlib.sha256(content).hexdigest(),
    }


def mapping_lines(
    run_id: int, *pairs: tuple, file_name: str = "scan_mapping.csv", day: int = 1
) -> list[dict]:
    """Build the rows of one mapping file from (source_scan_id, target_scan_id) pairs."""
    file_metadata = {
        "run_id": run_id,
        "file_name": file_name,
        "written_at": datetime(2025, 1, day),
    }
    return [
        file_metadata
        | {"line_no": line_no, "source_scan_id": source_id, "target_scan_id": target_id}
        for line_no, (source_id, target_id) in enumerate(pairs, 1)
    ]


def read_rows(instance_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows from an instance directory, or return an empty list if the table does not exist."""
    path = Path(instance_dir, f"{table_name}.parquet")
    files = [path] if path.is_file() else sorted(path.glob("*.parquet"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


_NAMES = [
    "Top",
    "Top",
    "Top",
    "top",
    "Top ",
    "",
    None,
    "飲料 🧃",
    "～",
    'a,"b"\r\nc\\',
    " ..",
    "x/y:z",
    "é" * 130,
]
_RATES = [0.0, 12.5, 50.0, 50.0, 77.25, 100.0, 140.0, -3.0, NAN, None]
_RATE_DOCUMENTS = [
    '{"osa": 90.5, "correct": 8, "wandering": 1, "missing": 2, "empty": 3}',
    '{"osa": 7, "correct": 12.0, "wandering": 1e1, "missing": 5, "empty": -1}',
    '{"osa": "7", "correct": true, "wandering": null, "missing": 2.5, "empty": [1]}',
    '{"Correct": 4, "shelves": [{"missing": 9}]}',
    "{ }",
    "[1]",
    '{"osa": 1',
    "",
    None,
]
_BODIES = [
    {},
    {
        "id": 1,
        "ID": "kept",
        "task_id": 2,
        "store": 3,
        "aisle": "A",
        "store_planogram": 4,
        "device": {"id": 5},
    },
    {
        "store": 399,
        "store_planogram": 0,
        "store_planogram_id": "../7.",
        "trace": 2**53 + 1,
        "tilt": 6.0,
    },
    {
        "store": "399",
        "store_planogram": False,
        "store_planogram_id": 9,
        "trace": 2**53,
        "tilt": 6,
    },
    {
        "store_planogram": "",
        "a.b": None,
        "note": '棚 "x"',
        "device": {"z": [1, 2], "id": 5},
        "replace_id": 1,
    },
    {
        "store_planogram_id": 5,
        "note": None,
        "device": {"id": 5, "z": [2, 1]},
        "files": "none",
        "captured_at": None,
    },
    {
        "store_planogram": "nul\0",
        "section_id": 1,
        "category_id": None,
        "created_at": "x",
        "updated_at": None,
    },
]
_BAD_PAYLOADS = [
    None,
    " null ",
    "[1]",
    '"text"',
    '{"_raw_data": {',
    "",
    '{"_raw_data": [], "store_planogram": 2}',
]
_BAD_TOKENS = ["0", "-4", "12.0", "1 2", "٣", "9" * 19, "\x0b7"]


def _scan_tables(
    rng: random.Random, scan_ids: list[int], times: list[datetime]
) -> dict[str, list[dict]]:
    payloads = [json.dumps(body) for body in _BODIES] + [
        json.dumps({"_raw_data": body}) for body in _BODIES
    ] * 4
    file_ids = [-1, 0, *range(1, 70), 2**63 - 1]
    contents = [b"", b"a", b"a\0", b"\xff" * 300, *(bytes([n]) for n in range(6)), None]
    return {
        "scans": [
            {
                "id": scan_id,
                "store_id": rng.choice([8, 8, 8, 1, 0, 77, None]),
                "created_at": rng.choice([*times, None]),
                "selected_category_id": rng.choice([1, 2, 3, 99, None]),
                "active_realogram_id": rng.choice([*range(1, 26), None]),
                "status": rng.choice(["done"] * 6 + ["Done", "done ", "error", None]),
                "has_report": rng.choice([True] * 6 + [False, None]),
                "provided_values": rng.choice(payloads + _BAD_PAYLOADS),
            }
            for scan_id in scan_ids
        ],
        "scan_files": [
            {
                "scan_id": rng.choice([*scan_ids, 999, None]),
                "file_id": rng.choice([*file_ids, *range(900, 906), None]),
                "file_type": rng.choice(
                    [
                        "image",
                        "",
                        None,
                        "a.PNG",
                        ".heic",
                        "x.d/raw",
                        "..a.b?",
                        "end.",
                        "d/",
                    ]
                ),
            }
            for _ in range(110)
        ],
        "image_files": [
            {
                "file_id": file_id,
                "original_filename": rng.choice(_NAMES),
                "content": rng.choice(contents),
            }
            for file_id in file_ids
        ],
        "master_data": [
            {"id": key, "kind": kind, "name": name}
            for kind in ("store", "category")
            for key, name in (
                (0, None),
                (1, f' "{kind}", one '),
                (2, ""),
                (3, "Three"),
                (8, "Three"),
            )
        ],
    }


def _shelf_tables(rng: random.Random, scan_ids: list[int]) -> dict[str, list[dict]]:
    dates = [
        date(2025, 8, 20),
        date(2025, 8, 25),
        date(2025, 8, 26),
        date(2025, 8, 31),
        date(2025, 9, 1),
        None,
    ]
    store_planogram_ids = [1, 1, 1, 2, 3, 4, 5, 6, 77, None]
    planogram_ids = [1, 1, 1, 1, 2, 3, 4, 5, 6, 77, None]
    entries = [
        {"map_by": "vote"},
        {"map_by": "Vote"},
        {"map_by": 2},
        {"map_by": 2.5},
        {"map_by": ""},
        {},
        "x",
        None,
    ]
    product_labels = [
        "ADDITIONAL",
        "non-additional",
        "addition",
        "keep",
        "keep",
        None,
        None,
    ]

    def make_log_json() -> str:
        keys = [*map(str, rng.sample(scan_ids, 40)), "007", "x", "9" * 20]
        return rng.choice(
            [json.dumps({key: rng.choice(entries) for key in keys})] * 8
            + ["{}", "[]", '{"1":', None]
        )

    def make_section(section_id: int | None) -> dict:
        product = {
            "action": rng.choice(product_labels),
            "merch_method": rng.choice(product_labels),
        }
        return {
            "id": section_id,
            "products": rng.choice([[product, None], [product], [product], [], None]),
        }

    daily_rows = [
        {
            "store_planogram_id": rng.choice(store_planogram_ids),
            "compliance_date": rng.choice(dates),
        }
        | {
            name: rng.choice(_RATES)
            for name in ("pre_osa", "post_osa", "pre_compliance", "post_compliance")
        }
        for _ in range(50)
    ]
    return {
        "realogram_bays": [
            {"realogram_id": key, "bay_id": bay}
            for key in range(3, 28)
            for bay in rng.choice([[None], [1], [2, 1]])
        ],
        "compliance_reports": [
            {
                "id": report_id,
                "realogram_id": rng.choice([*range(1, 28), None]),
                "section_id": rng.choice([1, 1, 2, 3, None]),
                "section_name": rng.choice(["Top"] * 12 + _NAMES),
                "store_planogram_id": rng.choice(store_planogram_ids),
                "planogram_id": rng.choice(planogram_ids),
                "scan_created_date": rng.choice(dates),
                "compliance_rate": rng.choice(_RATES),
                "facing_compliance_rate": rng.choice(_RATES),
                "compliance_rates": rng.choice(_RATE_DOCUMENTS),
            }
            for report_id in rng.sample(range(-5, 200), 70)
        ],
        "daily_compliance": daily_rows + daily_rows[:5],
        "majority_logs": [
            {
                "id": log_id,
                "store_planogram_id": rng.choice(store_planogram_ids),
                "scan_created_date": rng.choice(dates),
                "log_data": make_log_json(),
            }
            for log_id in range(25)
        ],
        "planograms": [
            {
                "id": key,
                "name": name,
                "category_id": key,
                "sections": [*map(make_section, (1, 2, 2, None)), None],
            }
            for key, name in enumerate(["Cola", "Cola", "cola ", "🧃", "～"], start=1)
        ]
        + [{"id": 6, "name": ""}],
        "store_planograms": [
            {"id": key, "planogram_id": planogram, "store_id": store}
            for key, planogram, store in (
                (1, 1, 8),
                (2, 3, 8),
                (3, 2, 1),
                (4, None, 77),
                (5, 77, None),
                (6, 6, 0),
            )
        ],
    }


def _run_tables(
    rng: random.Random, scan_ids: list[int], times: list[datetime]
) -> dict[str, list[dict]]:
    candidate_ids = [scan_id for scan_id in scan_ids if scan_id > 0] + [999]

    def make_run(run_id: int) -> dict:
        ids = rng.choices(candidate_ids, k=rng.choice([1, 8, 30, 45]))
        tokens = [
            rng.choice(["{}", "{}", " {}\t", "+{}", "00{}", "{},", "\r\n{}"]).format(
                key
            )
            for key in ids
        ]
        pairs = [[key, 1000 + rng.randrange(90)] for key in ids[:20]] + [
            [ids[0]],
            [ids[0], "5"],
            [ids[0], 1, 2],
            7,
        ]
        batches = rng.choice([[1], [1, 3], [2, "1", None]])
        checkpoint = json.dumps({"completed_batches": batches, "scan_mapping": pairs})
        calls = [
            {
                "batch": rng.choice([1, 1, 1, 2, None]),
                "attempt": rng.choice([1, 1, 2, 3, 4, 5, None]),
                "stage": rng.choice(
                    ["create", "create", "create", "fetch", "store", "Create", None]
                ),
                "item_id": rng.choice([*ids[:6], None]),
                "ok": rng.choice([True, False, None]),
                "error": rng.choice(["HTTP 503", "", "timeout", None]),
            }
            for _ in range(25)
        ]
        return {
            "run_id": run_id,
            "started_at": rng.choice(times),
            "copy_mode": rng.choice(["mapped", "auto"]),
            "target_store_id": rng.choice([399, 399, 0]),
            "scan_ids": ",".join(tokens),
            "picks": rng.choice(
                [None, "", "1, 2", "0,01,99,+3,-5,+12,,x," + "9" * 20, "1"]
            ),
            "checkpoint_json": rng.choice(
                [None, checkpoint, checkpoint, checkpoint[:40], "[]", "{}"]
            ),
            "calls": rng.choice([calls + calls[:4] + [None]] * 5 + [[], None]),
        }

    errors = [{"scan_ids": f"3,{token}"} for token in _BAD_TOKENS]
    errors += [
        {"scan_ids": None},
        {"scan_ids": " , "},
        {"scan_ids": "999"},
        {"target_store_id": None},
    ]
    errors += [{"copy_mode": None}, {"copy_mode": "Auto"}]
    names = [
        "initial_scan_mapping_1.csv",
        "scan_mapping_1.csv",
        "scan_mapping_updated_1.csv",
        "z 100%+a=b/c.csv",
        "",
    ]
    mapping_rows = [
        {
            "run_id": run_id,
            "file_name": name,
            "written_at": rng.choice(times[:4]),
            "line_no": line_no,
            "source_scan_id": rng.choice([*scan_ids[:30], 999, None]),
            "target_scan_id": (
                rng.choice([*scan_ids, 998, *[None] * 10]) if run_id != 3 else None
            ),
        }
        for run_id in (-1, *range(1, 9), 22, 23, 500)
        for name in rng.sample(names, rng.randint(1, 3))
        for line_no in range(1, 16)
    ]
    runs = [make_run(run_id) for run_id in range(-1, 11)] + [
        make_run(11 + n) | error for n, error in enumerate(errors)
    ]
    return {"copy_runs": runs, "scan_mappings": mapping_rows + mapping_rows[:20]}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, NaNs, ties, duplicates, dangling foreign keys, cycles, and int64 boundary IDs."""
    rng = random.Random(seed)
    scan_ids = [-(2**63), -5, 0, 2**53 + 1, 2**63 - 1, *range(1, 61)]
    midnight = datetime(2025, 8, 15)
    epsilon = timedelta(microseconds=1)
    times = [
        datetime(2025, 7, 31, 23),
        datetime(2025, 8, 1),
        datetime(2025, 9, 1),
        datetime(2025, 9, 28, 2, 30),
    ]
    times += [
        midnight - epsilon,
        *[midnight, midnight + timedelta(days=1) - epsilon] * 3,
        datetime(2025, 9, 1) - epsilon,
    ]
    return (
        _scan_tables(rng, scan_ids, times)
        | _shelf_tables(rng, scan_ids)
        | _run_tables(rng, scan_ids, times)
    )
