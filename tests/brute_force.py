"""Unoptimized pure Python reference implementations of the jobs that SQL cannot express."""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import unquote

from leadloom.operators.rollup import rollup_columns
from leadloom.plans.privacy import PERSONAL_TABLES
from leadloom.sources.inbox import MESSAGE_FIELDS
from leadloom.sources.schemas import TABLE_SCHEMAS
from leadloom.sources.scrapes import LEAD_FIELDS, RECORD_FIELDS
from tests.support import Row, get_sql_rows, table_rows, write_tables


def _try_parse_json(body: str | None) -> object:
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def parse_object_list(body: str | None) -> list[dict] | None:
    value = _try_parse_json(body)
    return (
        value
        if isinstance(value, list) and all(isinstance(v, dict) for v in value)
        else None
    )


def parse_inbox_page(body: str | None) -> dict | None:
    value = _try_parse_json(body)
    return (
        value
        if isinstance(value, dict) and isinstance(value.get("elements"), list)
        else None
    )


def responses(data_dir: str, kind: str) -> list[Row]:
    """Return the saved responses of the given kind, oldest first."""
    saved = [
        row for row in table_rows(data_dir, "saved_responses") if row["kind"] == kind
    ]
    return sorted(saved, key=lambda row: row["response_id"])


def get_latest_responses_by_url(data_dir: str, kind: str) -> dict[str, Row]:
    return {row["url"]: row for row in responses(data_dir, kind)}


def _extract_string_fields(entry: dict, members: dict[str, str]) -> Row:
    return {
        c: None if entry.get(m) is None else str(entry[m]) for m, c in members.items()
    }


def scrape_result_ingest(data_dir: str) -> Iterator[Row]:
    responses_by_url = get_latest_responses_by_url(data_dir, "result")
    for run in get_sql_rows("run_result_links", data_dir):
        body = responses_by_url.get(run.pop("result_url"), {}).get("body")
        for position, entry in enumerate(parse_object_list(body) or []):
            yield {
                **run,
                "position": position,
                **_extract_string_fields(entry, RECORD_FIELDS),
            }


def stream_result_ingest(data_dir: str) -> Iterator[Row]:
    urls = [row["url"] for row in responses(data_dir, "result")]
    for url, latest in get_latest_responses_by_url(data_dir, "result").items():
        entries = parse_object_list(latest["body"])
        yield {
            "url": url,
            "response_id": latest["response_id"],
            "attempts": urls.count(url),
            "readable": entries is not None,
            "records": len(entries or []),
            "keyless_records": sum(
                entry.get("profileUrl") is None for entry in entries or []
            ),
        }


def lead_list_ingest(data_dir: str) -> Iterator[Row]:
    for latest in get_latest_responses_by_url(data_dir, "leads").values():
        for position, entry in enumerate(parse_object_list(latest["body"]) or []):
            lead = _extract_string_fields(entry, LEAD_FIELDS)
            edits = entry.get("editionsHistory")
            timestamps = (
                [(e or {}).get("timestamp") for e in edits]
                if isinstance(edits, list)
                else None
            )
            yield {
                "response_id": latest["response_id"],
                "position": position,
                "profile_key": lead["slug"] and unquote(lead["slug"]),
                "history_ms": timestamps,
                **lead,
            }


def _iter_inbox_downloads(
    data_dir: str,
) -> Iterator[tuple[int, int | None, dict[int, dict | None]]]:
    downloads = defaultdict(dict)
    for row in responses(data_dir, "inbox"):
        downloads[row["fetch_id"]][row["page_no"]] = parse_inbox_page(row["body"])
    for fetch_id, pages in downloads.items():
        pages.pop(None, None)
        total = ((pages.get(0) or {}).get("paging") or {}).get("total")
        yield fetch_id, total if type(total) is int else None, pages


def inbox_page_ingest(data_dir: str) -> Iterator[Row]:
    for fetch_id, total, pages in _iter_inbox_downloads(data_dir):
        for page_no, page in pages.items():
            if page and page["elements"] and page_no in range(total or 0):
                for position, entry in enumerate(
                    page["elements"][0].get("snapshotData") or []
                ):
                    lineage = {
                        "fetch_id": fetch_id,
                        "page_no": page_no,
                        "position": position,
                    }
                    yield {**lineage, **_extract_string_fields(entry, MESSAGE_FIELDS)}


def inbox_download_gaps(data_dir: str) -> Iterator[Row]:
    fetch_ids = [row["fetch_id"] for row in responses(data_dir, "inbox")]
    for fetch_id, total, pages in _iter_inbox_downloads(data_dir):
        expected = range(total or 0)
        saved = [page for page_no, page in pages.items() if page_no in expected]
        counts = {
            "pages_ok": len(saved) - saved.count(None),
            "pages_unreadable": saved.count(None),
            "pages_missing": len(expected) - len(saved),
            "pages_surplus": sum(page_no >= (total or 0) for page_no in pages),
            "resume_page": next(
                (page_no for page_no in expected if not pages.get(page_no)), None
            ),
        }
        if total is None:
            counts = {**dict.fromkeys(counts), "resume_page": 0}
        yield {
            "fetch_id": fetch_id,
            "responses": fetch_ids.count(fetch_id),
            "total_pages": total,
            **counts,
        }


def _iter_listings(data_dir: str) -> Iterator[tuple[int, dict[str, dict], str | None]]:
    """Yield each listing's fetch ID, visited pages by URL, and pagination error, if any."""
    saved = responses(data_dir, "contacts")
    pages = {(row["fetch_id"], row["url"]): row for row in saved}
    first_pages = {row["fetch_id"]: row for row in saved if row["page_no"] == 0}

    def paginate(response: Row, visited: dict[str, dict]) -> str | None:
        page = _try_parse_json(response["body"])
        visited[response["url"]] = page if isinstance(page, dict) else {}
        if not isinstance(page, dict):
            return "unreadable_page"
        if not page.get("next"):
            return "error_page" if "error" in page else None
        if page["next"] in visited:
            return "loop"
        next_response = pages.get((response["fetch_id"], page["next"]))
        return paginate(next_response, visited) if next_response else "missing_page"

    for fetch_id in {row["fetch_id"] for row in saved}:
        visited = {}
        problem = (
            paginate(first_pages[fetch_id], visited)
            if fetch_id in first_pages
            else "no_start"
        )
        yield fetch_id, visited, problem


def contact_page_scan(data_dir: str) -> Iterator[Row]:
    for fetch_id, visited, _ in _iter_listings(data_dir):
        for page_index, page in enumerate(visited.values()):
            for position, entry in enumerate(page.get("results") or []):
                lineage = {
                    "fetch_id": fetch_id,
                    "page_index": page_index,
                    "position": position,
                }
                fields = {
                    name: entry.get(name)
                    for name in ("profile_key", "full_name", "tags")
                }
                yield {**lineage, "row_id": entry.get("id"), **fields}


def contact_listing_problems(data_dir: str) -> Iterator[Row]:
    for fetch_id, visited, problem in _iter_listings(data_dir):
        index, url = max(enumerate(visited), default=(None, None))
        if problem:
            last_page = {"last_page_index": index, "last_url": url}
            yield {"fetch_id": fetch_id, **last_page, "problem": problem}


def renumber_rows(rows: Iterator[Row], id_column: str, *order_by: str) -> list[Row]:
    """Sort rows by ``order_by`` and set ``id_column`` to the zero-based row number."""
    sorted_rows = sorted(rows, key=lambda row: [row[name] for name in order_by])
    return [{**row, id_column: index} for index, row in enumerate(sorted_rows)]


def inbox_archive_merge(data_dir: str) -> Iterator[Row]:
    def get_dedup_key(row: Row) -> tuple:
        return (
            row["conversation_id"],
            row["sender_url"],
            row["recipient_urls"],
            row["sent_at"],
        )

    archive = table_rows(data_dir, "messages")
    yield from ({**row, "is_new": False} for row in archive)
    seen_keys = set(map(get_dedup_key, archive))
    for row in renumber_rows(
        inbox_page_ingest(data_dir), "turn", "fetch_id", "page_no", "position"
    ):
        if get_dedup_key(row) not in seen_keys:
            seen_keys.add(get_dedup_key(row))
            yield {
                "message_id": None,
                "is_new": True,
                **{c: row[c] for c in MESSAGE_FIELDS.values()},
            }


def nullify_non_finite(value: object) -> object:
    return json.loads(json.dumps(value), parse_constant=lambda _: None)


def _iter_leaves(value: object) -> Iterator[tuple[str, object]]:
    pending = [("root", value)]
    while pending:
        path, node = pending.pop(0)
        if isinstance(node, dict):
            pending[:0] = [(f"{path}.{name}", child) for name, child in node.items()]
        elif isinstance(node, list):
            pending[:0] = [
                (f"{path}[{index}]", child) for index, child in enumerate(node)
            ]
        else:
            yield path, node


def sanitize_nested_values(data_dir: str) -> Iterator[Row]:
    for row in nullify_non_finite(table_rows(data_dir, "contact_imports")):
        yield {
            name: row[name] for name in ("import_id", "profile_key", "score", "signals")
        }


def non_finite_audit(data_dir: str) -> Iterator[Row]:
    for row in table_rows(data_dir, "contact_imports"):
        floats = [
            (path, leaf) for path, leaf in _iter_leaves(row) if isinstance(leaf, float)
        ]
        non_finite = [
            f"{path} = {number}" for path, number in floats if not math.isfinite(number)
        ]
        yield {
            "import_id": row["import_id"],
            "is_valid": not non_finite,
            "bad_values": len(non_finite),
            "first_bad": non_finite[0] if non_finite else None,
        }


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def crm_fuzzy_name_match(data_dir: str) -> Iterator[Row]:
    def normalize_name(name: str | None) -> str:
        return " ".join(filter(None, (name or "").lower().split(" ")))

    crm = [
        (normalize_name(row["crm_name"]), row)
        for row in get_sql_rows("keyed_crm", data_dir)
    ]
    for person in get_sql_rows("crm_match", data_dir):
        name = normalize_name(person["full_name"])
        if person["crm_id"] is not None or len(name) < 6:
            continue
        # Prefilter: within edit distance 2, the character sets differ by at most four characters.
        scored = [
            (edit_distance(name, crm_name), row["crm_id"], row["crm_name"])
            for crm_name, row in crm
            if len(crm_name) >= 6 and len(set(name) ^ set(crm_name)) <= 4
        ]
        candidates = sorted(entry for entry in scored if entry[0] <= 2)
        if candidates:
            yield {
                "profile_key": person["profile_key"],
                "full_name": person["full_name"],
                "candidates": len(candidates),
                **dict(zip(("distance", "crm_id", "crm_name"), candidates[0])),
            }


def _get_message_pairs(data_dir: str) -> list[tuple[str, str]]:
    return [
        (row["sender_key"], row["recipient_key"])
        for row in get_sql_rows("exchanges", data_dir)
    ]


def message_network_rank(data_dir: str) -> Iterator[Row]:
    edges = _get_message_pairs(data_dir)
    adjacency = {person: [] for edge in edges for person in edge}
    for sender, recipient in edges:
        adjacency[sender].append(recipient)
    ranks = {person: 1 / len(adjacency) for person in adjacency}
    for _ in range(20):
        dangling_mass = sum(
            rank for person, rank in ranks.items() if not adjacency[person]
        )
        contribs = {person: dangling_mass / len(adjacency) for person in adjacency}
        for sender, recipient in edges:
            contribs[recipient] += ranks[sender] / len(adjacency[sender])
        ranks = {
            person: 0.15 / len(adjacency) + 0.85 * value
            for person, value in contribs.items()
        }
    for person, rank in ranks.items():
        yield {
            "profile_key": person,
            "influence": rank,
            "senders": len(
                {sender for sender, recipient in edges if recipient == person}
            ),
            "recipients": len(set(adjacency[person])),
        }


def introduction_paths(data_dir: str) -> Iterator[Row]:
    edges = _get_message_pairs(data_dir)
    edges += [(b, a) for a, b in edges]
    connection_keys = {
        row["profile_key"] for row in table_rows(data_dir, "connections")
    }
    shortest = {a: (0, a) if a in connection_keys else (math.inf, "") for a, _ in edges}
    previous = None
    while previous != shortest:
        previous = dict(shortest)
        for a, b in edges:
            shortest[b] = min(shortest[b], (shortest[a][0] + 1, shortest[a][1]))
    for person, (hops, nearest) in shortest.items():
        yield {
            "profile_key": person,
            "hops": hops if nearest else None,
            "nearest_connection": nearest or None,
        }


def profile_key_conflicts(data_dir: str) -> Iterator[Row]:
    def extract_key(url: str) -> str:
        return unquote(url.rstrip("/").split("/")[-1])

    urls = [
        row["profile_url"]
        for row in table_rows(data_dir, "engagements")
        if row["profile_url"]
    ]
    key_pairs = [
        (extract_key(re.split("[?#]", url)[0].strip(" ")).lower(), extract_key(url))
        for url in urls
    ]
    pair_counts = Counter(pair for pair in key_pairs if pair[0])
    by_clean, by_raw = (Counter(pair[side] for pair in pair_counts) for side in (0, 1))
    for (clean, raw), record_count in pair_counts.items():
        if by_clean[clean] > 1 or by_raw[raw] > 1:
            unambiguous = [
                (-n, k)
                for (c, k), n in pair_counts.items()
                if c == clean and by_raw[k] == 1
            ]
            yield {
                "clean_key": clean,
                "profile_key": raw,
                "records": record_count,
                "is_split": by_clean[clean] > 1,
                "is_mixed": by_raw[raw] > 1,
                "main_key": min(unambiguous, default=(0, None))[1],
            }


def _entries(body: str | None, name: str) -> list[tuple[int, dict]]:
    value = _try_parse_json(body)
    items = value.get(name) if isinstance(value, dict) else None
    indexed_items = enumerate(items if isinstance(items, list) else [])
    return [
        (position, entry)
        for position, entry in indexed_items
        if isinstance(entry, dict)
    ]


def _get_typed_field(entry: dict, name: str, kind: type) -> object:
    value = entry.get(name)
    return (
        value
        if type(value) is kind and (kind is str or -(2**63) <= value < 2**63)
        else None
    )


def _read_sorted_calls(data_dir: str) -> list[Row]:
    return sorted(table_rows(data_dir, "host_calls"), key=lambda call: call["call_id"])


def _iter_observed_rows(data_dir: str) -> Iterator[tuple[int, str, Row]]:
    for call in _read_sorted_calls(data_dir):
        list_field = {"create": "items", "list": "results"}.get(call["action"])
        for _, entry in _entries(call["response_body"], list_field):
            row_id = _get_typed_field(entry, "id", int)
            key = _get_typed_field(entry, "profile_key", str)
            if call["status"] in range(200, 300) and row_id is not None and key:
                yield row_id, key, call


def contact_id_backfill(
    data_dir: str, contacts: list[Row] | None = None
) -> Iterator[Row]:
    contacts = (
        get_sql_rows("engagement_sync", data_dir) if contacts is None else contacts
    )
    observations = list(_iter_observed_rows(data_dir))
    used_ids = {row["row_id"] for row in contacts}
    latest_by_id = {obs[0]: obs for obs in observations}
    candidates = {
        obs[1]: obs
        for obs in observations
        if latest_by_id[obs[0]] is obs and obs[0] not in used_ids
    }
    for row in contacts:
        if row["row_id"] is None and row["profile_key"] in candidates:
            row_id, _, call = candidates[row["profile_key"]]
            yield {
                **row,
                "row_id": row_id,
                "id_source": call["action"],
                "call_id": call["call_id"],
            }
        else:
            source = "pending" if row["row_id"] is None else "stored"
            yield {**row, "id_source": source, "call_id": None}


def group_attempts_by_key(data_dir: str) -> dict[str, list[tuple[Row, int, dict]]]:
    """Group write attempts by profile key as (call, position, item), in the order sent."""
    attempts = defaultdict(list)
    for call in _read_sorted_calls(data_dir):
        for position, item in _entries(call["request_body"], "items"):
            if call["action"] in ("create", "update") and _get_typed_field(
                item, "profile_key", str
            ):
                attempts[item["profile_key"]].append((call, position, item))
    return attempts


def failed_write_recovery(data_dir: str) -> Iterator[Row]:
    observed_keys = {key for _, key, _ in _iter_observed_rows(data_dir)}
    for key, attempts in group_attempts_by_key(data_dir).items():
        call, position, item = attempts[-1]
        is_create = call["action"] == "create"
        row_id = None if is_create else _get_typed_field(item, "id", int)
        rejections = [
            rejection for _, rejection in _entries(call["response_body"], "rejected")
        ]
        reasons = [
            _get_typed_field(r, "reason", str)
            for r in rejections
            if _get_typed_field(r, "position", int) == position
        ]
        maybe_applied = any(
            sent_call["status"] not in range(400, 500) for sent_call, _, _ in attempts
        )
        if call["status"] in range(200, 300) or (is_create and key in observed_keys):
            outcome = "applied"
        elif reasons:
            outcome = "rejected"
        else:
            outcome = (
                "held" if (maybe_applied if is_create else row_id is None) else "resend"
            )
        yield {
            "profile_key": key,
            "attempts": len(attempts),
            **{name: call[name] for name in ("call_id", "action", "status")},
            "row_id": row_id,
            "outcome": outcome,
            "reason": reasons[0] if outcome == "rejected" else None,
        }


def _get_update_targets(table: list[Row]) -> dict[str, Row]:
    """Map each profile key to its update target, the row with the highest row ID."""
    return {
        row["profile_key"]: row
        for row in sorted(table, key=lambda row: row["row_id"] or 0)
    }


def upsert_rows(table: list[Row], source: list[Row]) -> list[Row]:
    table = [dict(row) for row in table]
    targets = _get_update_targets(table)
    for values in source:
        if values["profile_key"] in targets:
            targets[values["profile_key"]].update(values)
        else:
            table.append(dict.fromkeys(TABLE_SCHEMAS["contacts"].names) | values)
    return table


def compute_sync_values(data_dir: str, scope: str = "all") -> list[Row]:
    """Return the values a sync writes per person, from all records or only the latest scrape."""
    rows = [
        row for row in get_sql_rows("synced_rows", data_dir) if row["scope"] == scope
    ]
    return [{name: row[name] for name in rollup_columns()} for row in rows]


def copy_with_snapshots(data_dir: str, snapshot_range: range, output_dir: Path) -> str:
    """Copy the sync's input tables, keeping only the snapshots in ``snapshot_range``."""
    records = [
        row
        for row in table_rows(data_dir, "engagements")
        if row["snapshot_no"] in snapshot_range
    ]
    other_tables = {name: table_rows(data_dir, name) for name in ("leads", "contacts")}
    return write_tables(output_dir, engagements=records, **other_tables)


def changed_only_sync(data_dir: str, contacts: list[Row]) -> Iterator[Row]:
    targets = _get_update_targets(contacts)
    counts = Counter()
    for person in sorted(
        compute_sync_values(data_dir), key=lambda person: person["profile_key"]
    ):
        existing = targets.get(person["profile_key"])
        changed_columns = existing and [
            name for name in person if person[name] != existing[name]
        ]
        if not existing or (changed_columns and existing["row_id"] is not None):
            action = "update" if existing else "create"
            batch_fields = dict(
                zip(("batch_no", "position"), divmod(counts[action], 200))
            )
            counts[action] += 1
            change_fields = {
                "row_id": existing and existing["row_id"],
                "changed_columns": changed_columns,
            }
            yield {"action": action, **batch_fields, **change_fields, **person}


def _merge_duplicates(contacts: list[Row]) -> Iterator[Row]:
    groups = defaultdict(list)
    for n, row in enumerate(contacts):
        groups[row["profile_key"] or n].append(row)
    for rows in groups.values():
        unique_tags = {
            tag.strip(" ") for row in rows for tag in (row["tags"] or "").split(",")
        }
        tags = ",".join(sorted(unique_tags - {""})) or None
        yield (
            {**max(rows, key=lambda row: row["row_id"]), "tags": tags}
            if rows[1:]
            else rows[0]
        )


def stream_sync_with_upkeep(
    data_dir: str, work_dir: Path, pause_after: int
) -> list[Row]:
    before_pause, after_pause = (
        compute_sync_values(
            copy_with_snapshots(data_dir, snapshots, work_dir / str(snapshots.start)),
            "newest",
        )
        for snapshots in (range(pause_after + 1), range(pause_after + 1, 1000))
    )
    import_columns = ("profile_key", "full_name", "job_title", "company_name", "score")
    imports = [
        {c: row[c] for c in import_columns}
        for row in get_sql_rows("clean_import_rows", data_dir)
    ]
    table = upsert_rows(
        upsert_rows(table_rows(data_dir, "contacts"), before_pause), imports
    )
    backfilled = contact_id_backfill(data_dir, table)
    table = [
        {name: row[name] for name in TABLE_SCHEMAS["contacts"].names}
        for row in backfilled
    ]
    return upsert_rows(list(_merge_duplicates(table)), after_pause)


def _normalize_person_key(text: str, is_url: bool) -> str:
    stripped = re.split("[?#]", text)[0].strip(" ")
    return (
        unquote(stripped.rstrip("/").split("/")[-1]) if is_url else stripped
    ).lower()


def owners(record: Row) -> set[str]:
    """Return the normalized keys of the people referenced by a row or JSON record."""

    def get_strings(*names: str) -> list[str]:
        return [record[name] for name in names if isinstance(record.get(name), str)]

    urls = get_strings(
        "profile_url", "crm_url", "sender_url", "profileUrl", "SENDER PROFILE URL"
    )
    urls += ",".join(get_strings("recipient_urls", "RECIPIENT PROFILE URLS")).split(",")
    keys = [
        *get_strings("profile_key"),
        *map(unquote, get_strings("slug", "profileSlug")),
    ]
    return (
        {_normalize_person_key(url, True) for url in urls}
        | {_normalize_person_key(key, False) for key in keys}
    ) - {""}


def find_record_lists(value: object) -> list[list]:
    """Return the lists of records in a parsed JSON body."""
    if not isinstance(value, dict):
        return [value] if isinstance(value, list) else []
    elements = value["elements"] if isinstance(value.get("elements"), list) else []
    pages = [
        element.get("snapshotData") for element in elements if isinstance(element, dict)
    ]
    return [
        x
        for x in (value.get("items"), value.get("results"), *pages)
        if isinstance(x, list)
    ]


def person_erasure(data_dir: str) -> Iterator[Row]:
    requests = {
        r["request_id"]: owners(r) for r in table_rows(data_dir, "erasure_requests")
    }
    erasure_keys = set().union(*requests.values())
    for name, body_columns in PERSONAL_TABLES.items():
        records = rows = table_rows(data_dir, name)
        if body_columns:
            record_lists = [
                x
                for row in rows
                for c in body_columns
                for x in find_record_lists(_try_parse_json(row[c]))
            ]
            records = [
                entry
                for entries in record_lists
                for entry in entries
                if isinstance(entry, dict)
            ]
        keys_per_record = list(map(owners, records))
        remaining = sum(not keys & erasure_keys for keys in keys_per_record)
        for request_id, request_keys in requests.items():
            counts = {
                "removed": sum(bool(request_keys & keys) for keys in keys_per_record),
                "remaining": remaining,
            }
            yield {"request_id": request_id, "table_name": name, **counts}


def find_suppression_key(record: Row, suppressed_keys: set[str]) -> str | None:
    """Return the suppressed key matching a scraped record's URL, falling back to its profile key."""
    if record["profile_url"] is None:
        return None
    key = unquote(record["profile_url"].rstrip("/").split("/")[-1])
    candidates = _normalize_person_key(
        record["profile_url"], True
    ), _normalize_person_key(key, False)
    return next(
        (candidate for candidate in candidates if candidate in suppressed_keys), None
    )


def erasure_suppression(data_dir: str) -> Iterator[Row]:
    suppressed_keys = set().union(
        *map(owners, table_rows(data_dir, "erasure_requests"))
    )
    scrapes = defaultdict(list)
    for record in table_rows(data_dir, "engagements"):
        scrapes[record["snapshot_no"], record["source"]].append(
            find_suppression_key(record, suppressed_keys)
        )
    for (snapshot_no, source), keys in scrapes.items():
        yield {
            "snapshot_no": snapshot_no,
            "source": source,
            "records": len(keys),
            "suppressed_records": len(keys) - keys.count(None),
            "suppressed_people": len(set(keys) - {None}),
        }
