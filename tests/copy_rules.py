"""Pure-Python, scan-by-scan reference implementation of the copy rules, used to validate the Spark jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta
from operator import itemgetter

from tests.instances import with_index_fields, read_rows

DROPPED_KEYS_BY_MODE = {
    "mapped": {"task_id", "id", "created_at", "updated_at"},
    "auto": {"task_id", "id", "created_at", "updated_at"}
    | {"category_id", "section_id", "store_planogram", "aisle", "replace_id"},
}


def parse_exactly(text: str) -> object:
    """Parse JSON, preserving the literal text of each float so that 6.0 differs from 6."""
    return json.loads(text, parse_float=lambda literal: ("fraction", literal))


def request_body(text: str | None, mode: str) -> dict | str:
    """Return the request body from a JSON payload, or a reason code if the payload is unusable in this mode."""
    try:
        payload = parse_exactly("null" if text is None else text)
    except ValueError:
        return "invalid_payload"
    if not isinstance(payload, dict):
        return "no_payload" if payload is None else "invalid_payload"
    body = payload.get("_raw_data", payload if mode == "mapped" else None)
    return body if isinstance(body, dict) else "invalid_raw_data"


class CopyRules:
    """Computes the expected results of copying scans from a source instance directory."""

    def __init__(self, path: str):
        self.payloads = {
            scan["id"]: scan["provided_values"] for scan in read_rows(path, "scans")
        }
        self.images = {
            row["file_id"]: row
            for row in read_rows(path, "image_files")
            if row["content"] is not None
        }
        self.runs = read_rows(path, "copy_runs")
        self.files = defaultdict(set)
        for link in read_rows(path, "scan_files"):
            self.files[link["scan_id"]] |= {link["file_id"]} - {None}

    def outcomes(
        self, scan_ids, mode: str, store_id: int, captured_at: int, run_id: int = 0
    ) -> dict[tuple, dict]:
        """Return the expected outcome of each existing scan in a run, keyed by (run_id, scan_id)."""
        sorted_ids = sorted(set(scan_ids) & set(self.payloads))
        outcomes = {}
        for index, scan_id in enumerate(sorted_ids):
            batch_files = set().union(
                *(
                    self.files[other_id]
                    for other_id in sorted_ids[index // 10 * 10 :][:10]
                )
            )
            file_ids = sorted(
                file_id for file_id in self.files[scan_id] if file_id in self.images
            )
            body = request_body(self.payloads[scan_id], mode)
            if 5 * sum(file_id in self.images for file_id in batch_files) < 4 * len(
                batch_files
            ):
                outcome = {"status": "failed", "reason": "fetch_gate"}
            elif isinstance(body, str):
                outcome = {
                    "status": "failed" if mode == "auto" else "skipped",
                    "reason": body,
                }
            elif not file_ids:
                outcome = {"status": "skipped", "reason": "no_files"}
            else:
                filtered_body = {
                    key: value
                    for key, value in body.items()
                    if key not in DROPPED_KEYS_BY_MODE[mode]
                }
                request = filtered_body | {
                    "store": store_id,
                    "captured_at": captured_at,
                }
                outcome = {
                    "status": "created",
                    "reason": None,
                    "files": file_ids,
                    "request": request,
                }
            outcomes[run_id, scan_id] = outcome | {"batch": index // 10 + 1}
        return outcomes

    def listed_ids(self) -> dict[int, list[int]]:
        """Return the scan IDs of each valid run, preserving order and duplicates."""
        scan_ids_by_run = {}
        for run in self.runs:
            tokens = [
                token
                for part in (run["scan_ids"] or "").split(",")
                if (token := part.strip(" \t\r\n"))
            ]
            ids_valid = all(
                re.fullmatch(r"\+?[0-9]+", token) and 0 < int(token) < 2**63
                for token in tokens
            )
            if (
                tokens
                and ids_valid
                and run["target_store_id"] is not None
                and run["copy_mode"] in DROPPED_KEYS_BY_MODE
            ):
                scan_ids_by_run[run["run_id"]] = [int(token) for token in tokens]
        return scan_ids_by_run

    def request_outcomes(self) -> dict[tuple, dict]:
        """Return the expected outcomes of all valid runs."""
        scan_ids_by_run, outcomes = self.listed_ids(), {}
        for run in self.runs:
            if run["run_id"] in scan_ids_by_run:
                epoch_seconds = (run["started_at"] - datetime(1970, 1, 1)) // timedelta(
                    seconds=1
                )
                settings = (
                    run["copy_mode"],
                    run["target_store_id"],
                    epoch_seconds,
                    run["run_id"],
                )
                outcomes |= self.outcomes(scan_ids_by_run[run["run_id"]], *settings)
        return outcomes

    def assert_target_holds(
        self, path: str, expected: dict[tuple, dict], ledgers=("copy_ledger",)
    ) -> None:
        """Assert that the target has exactly the expected ledger rows, scans, links and files, with no duplicates."""
        ledger = [row for name in ledgers for row in read_rows(path, name)]
        assert sorted(
            map(
                itemgetter("run_id", "source_scan_id", "batch", "status", "reason"),
                ledger,
            )
        ) == sorted(
            (*key, outcome["batch"], outcome["status"], outcome["reason"])
            for key, outcome in expected.items()
        )
        created = [row for row in ledger if row["status"] == "created"]
        scan_rows = read_rows(path, "scans")
        image_rows = read_rows(path, "image_files")
        scans = {row["id"]: row for row in scan_rows}
        images = {row["file_id"]: row for row in image_rows}
        assert len(scan_rows) == len(scans) == len(created)
        assert (
            len(image_rows)
            == len(images)
            == len({file_id for row in created for file_id in row["source_file_ids"]})
        )

        expected_links = []
        for row in created:
            outcome, scan = (
                expected[row["run_id"], row["source_scan_id"]],
                scans[row["target_scan_id"]],
            )
            request = parse_exactly(row["payload"])
            assert scan["id"] > 0 and scan["id"] not in self.payloads
            assert request == outcome["request"] | {"files": request["files"]}
            assert parse_exactly(scan["provided_values"]) == {"_raw_data": request}
            assert scan["store_id"] == request["store"]
            assert scan["created_at"] == datetime(1970, 1, 1) + timedelta(
                seconds=request["captured_at"]
            )
            assert row["payload_keys"] == sorted(request)
            assert row["source_file_ids"] == outcome["files"]
            for old, new in zip(outcome["files"], request["files"], strict=True):
                assert images[new] == with_index_fields(self.images[old]) | {
                    "file_id": new,
                    "file_type": "image",
                }
                expected_links.append((scan["id"], new, "image"))
        assert sorted(
            tuple(link.values()) for link in read_rows(path, "scan_files")
        ) == sorted(expected_links)
