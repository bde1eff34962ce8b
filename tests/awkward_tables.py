"""Small random tables generated from a limited pool of edge-case values.

All names, links, messages and malformed bodies are synthetic. The small value pool makes ties,
duplicates, hot keys and exact window boundaries common.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from leadloom.sources.inbox import MESSAGE_FIELDS
from leadloom.sources.scrapes import LEAD_FIELDS, RECORD_FIELDS
from tests.support import Row, post, url

# Maps each slug, as it appears in a URL, to its expected profile key.
EDGE_CASE_SLUGS = {
    "ren%C3%A9": "rené",
    "ren%c3%a9": "rené",
    "rené": "rené",
    "rene\u0301": "rene\u0301",
    "c++": "c++",
    "100%": "100%",
    "a%2Fb": "a/b",
    "%2541": "%41",
    "%FF": "\ufffd",
    "%ED%A0%80": "\ufffd\ufffd\ufffd",
    "%F0%9F%9A%80": "🚀",
    "\uff5e": "\uff5e",
    "BUSY": "BUSY",
    "busy ": "busy ",
    "?ref=feed": "?ref=feed",
    "": "",
}
PLAIN_SLUGS = [f"p{number}" for number in range(45)]
EDGE_CASE_NAMES = [
    None,
    None,
    "",
    " ",
    "null",
    "Ann",
    "ANA  AALTO ",
    "Ana Aalt🚀",
    'Bo "B", \\ Jr\r\n',
]
NAMES = [
    f"{a} {b}"
    for a in ("Ana", "Anna", "Bo", "Cyrille")
    for b in ("Aalto", "Alto", "Brön", "Cox")
]
COMPANIES = [
    None,
    "",
    " ",
    "...",
    "Inc.",
    "Acme",
    "ACME  B.V.",
    "Acme, Inc.",
    "Acme Ltd NV",
    "Ünï 3",
]
TEXTS = [
    "Nice",
    'a, "b"\\',
    "two\r\nlines",
    "cr\rlf\n!",
    "null",
    "🚀",
    "\u00a0",
    "",
    "[1]",
    "#x",
]
SEPARATORS = ["|", " | ", "\u00a0|\t", "||", "\n|\u2003"]
NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.5, 1e300, 7.25]
ERASURE_SUBJECTS = [
    *[
        None,
        "",
        " ",
        "%",
        ".*",
        "Ana Aalto",
        "nobody",
        "p3",
        "p3",
        "p1?x=/p2",
        "sent7",
        "sent8",
    ],
    *[
        f" {url('Busy/')}?ref=a#b ",
        url("REN%C3%89"),
        url("a%2Fb"),
        url("%2541"),
        url("p11//"),
    ],
]

# 02:30 on this date falls in the DST gap of the test time zone.
BASE_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


class _RandomDataGenerator(Random):
    def one(self, *values):
        return self.choice(values)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def ids(self, count: int) -> list[int]:
        return [2**33 + offset for offset in self.sample(range(count * 3), count)]

    def slug(self) -> str:
        return self.one(
            "busy",
            self.choice(PLAIN_SLUGS),
            self.choice(PLAIN_SLUGS + list(EDGE_CASE_SLUGS) * 3),
        )

    def key(self) -> str | None:
        slug = self.slug()
        return None if self.random() < 0.05 else EDGE_CASE_SLUGS.get(slug, slug)

    def url(self) -> str | None:
        slug = self.slug()
        if self.random() < 0.05:
            return None
        return (url(slug) if slug and self.random() < 0.9 else slug) + self.one(
            "", "", "/", "//"
        )

    def name(self) -> str | None:
        return self.one(
            "Hidden Member",
            self.choice(NAMES),
            self.choice(NAMES + EDGE_CASE_NAMES * 3),
        )

    def instant(self) -> datetime:
        return BASE_TIMESTAMP + timedelta(
            days=self.one(0, 0, 1, 7, 14, 28, 90, 104, 297),
            seconds=self.one(0, 0, 0, 1, 1800, 1801, 3600, -9000),
        )

    def time_text(self, separator: str, suffix: str) -> str | None:
        text = self.instant().isoformat(separator) + suffix
        if self.random() < 0.88:
            return text
        invalid_timestamps = [
            f"2024-02-30{separator}10:00:00",
            f"2024-03-10{separator}24:00:00",
        ]
        return self.one(
            None,
            "",
            text[:10],
            text + "\n",
            "0000" + text[4:],
            self.choice(invalid_timestamps) + suffix,
        )

    def piped(self, factory, max_count: int) -> str | None:
        if self.random() < 0.2:
            return None
        return self.choice(SEPARATORS).join(self.some(factory, max_count)) + self.one(
            "", "", "", " |"
        )

    def link(self) -> str:
        standard_link = f"https://social.example/feed/{post(self.randint(1, 14))}"
        edge_case_links = [
            "urn:li:share:1",
            "urn%3Ali%3Aactivity%3A1",
            f"urn:li:ugcPost:9?c={post(2)}",
        ]
        return standard_link if self.random() < 0.85 else self.choice(edge_case_links)

    def record(self) -> Row:
        return {
            "source": self.one("company", "personal"),
            "profile_url": self.url(),
            "first_name": self.name(),
            "last_name": self.name(),
            "full_name": self.name(),
            "degree": self.one(None, "", "1st", "2nd", "unknown"),
            "occupation": self.one(
                None, "", "Chief at Acme", "chief at Acme", "Intern"
            ),
            "posts_url": self.piped(self.link, 4),
            "comment_url": self.piped(self.link, 3),
            "comments": self.piped(lambda: self.choice(TEXTS), 3),
            "seen_at": self.time_text("T", self.one("Z", "Z", ".000Z", ".001Z")),
            "last_commented_at": self.time_text("T", "Z"),
        }

    def lead(self) -> Row:
        # New Year's Eve in Brussels, before 1970, the last instant of 9999, and far beyond it.
        epoch_millis = [
            None,
            1704151800000,
            1719786600000,
            -1,
            253402300799999,
            2**62,
            -(2**63) + 1,
        ]
        edits = self.some(
            lambda: self.one(None, *[{"timestamp": ms} for ms in epoch_millis]), 3
        )
        return {
            "slug": self.one(None, *[self.slug()] * 9),
            "job_title": self.one(None, "", " ", "Chief", "Intern"),
            "company_name": self.choice(COMPANIES),
            "company_id": self.one(None, "", "007", "7", "8"),
            "history": self.one(None, edits, edits),
        }

    def message(self) -> Row:
        group_urls = self.one(",", " , ").join(self.url() or "" for _ in range(3))
        return {
            "conversation_id": self.one(
                None, "", *["long"] * 4, *[f"c{self.randint(1, 60)}"] * 6
            ),
            "sender_url": self.url(),
            "sender_name": self.one(None, None, "", "Ana", "Ana"),
            "recipient_urls": group_urls if self.random() < 0.15 else self.url(),
            "recipient_name": self.one(None, None, "", "Ana", "Ana"),
            "sent_at": self.time_text(" ", " UTC"),
        }

    def contact(self) -> Row:
        return {
            "profile_key": self.key(),
            "full_name": self.name(),
            "degree": self.one(None, "", "1st"),
            "job_title": self.one(None, "Chief"),
            "comment_texts": self.one(None, [], ["old", None]),
            "likes_company": self.one(None, 0, 3),
            "score": self.choice(NUMBERS),
            "tags": self.one(None, "", "vip", " VIP,,vip , é\t"),
        }

    def imported(self) -> Row:
        def make_visit():
            return self.one(
                None, {"page": self.one(None, "", "nan"), "dwell": self.choice(NUMBERS)}
            )

        signals = {
            "weights": self.one(None, self.some(lambda: self.choice(NUMBERS), 3)),
            "fit": self.one(None, {"level": self.choice(NUMBERS), "note": self.name()}),
            "visits": self.one(None, self.some(make_visit, 3)),
        }
        return {
            "profile_key": self.one(
                " ", self.key(), self.key(), *[f"n{self.randint(1, 9999)}"] * 5
            ),
            "full_name": self.name(),
            "job_title": self.one(None, "", " ", "tab\there", "line\u2028break"),
            "company_name": self.choice(COMPANIES),
            "tags": self.one(None, "", "imported"),
            "score": self.choice(NUMBERS),
            "signals": self.one(None, signals, signals),
        }

    def crm_person(self) -> Row:
        return {
            "crm_name": self.one(self.name(), f"Ana Alt{self.randint(1, 40)}"),
            "crm_url": self.one(None, self.url(), self.url()),
            "org_name": self.choice(COMPANIES),
            "add_time": self.time_text(" ", ""),
        }

    def connection(self) -> Row:
        return {
            "profile_key": self.one(
                None, self.choice(PLAIN_SLUGS), self.choice(PLAIN_SLUGS)
            ),
            "connected_on": self.one(None, date(2023, 1, 1), date(2024, 5, 5)),
        }

    def decision(self) -> Row:
        return {
            "profile_key": self.key(),
            "decided_at": self.instant()
            + timedelta(microseconds=self.one(0, 0, 0, 1, 1000)),
            "status": self.one(
                None, "Outreach ", *["outreach", "nurture_cold", "disqualified"] * 3
            ),
            "reason": self.one(None, None, "", "competitor", "potential_employee"),
        }

    def result_link(self) -> str:
        return f"https://files.example/{self.randint(1, 25)}/result.json"

    def run(self) -> Row:
        failure_logs = [
            None,
            "https://filesXexample/1/result.json",
            "https://files.example/a\u00a0b/result.json",
            "https://files.example//result.json",
        ]
        success_log = f"https://files.example/1/result.csv\n{self.result_link()}l, {self.result_link()}"
        return {
            "agent_id": self.one(1, self.randint(2, 9)),
            "source": self.one("company", "personal"),
            "launched_at": self.instant(),
            "log_text": self.one(success_log, self.choice(failure_logs)),
        }

    def members(self, row: Row, field_mapping: dict[str, str]) -> Row:
        fields = {
            f: row[c]
            for f, c in field_mapping.items()
            if row[c] is not None or self.random() < 0.5
        }
        return {**fields, "unknown": {"nested": [1, None]}}

    def body(self, payload: object) -> str | None:
        text = json.dumps(
            payload, indent=self.one(None, 1), ensure_ascii=self.one(True, False)
        )
        if self.random() < 0.85:
            return self.one("", " \n") + text + self.one("", "\r\n")
        malformed = [
            text[:-1],
            text + "]",
            text + text,
            f"{text},{text}",
            text + " ok",
            f"[{text}]",
        ]
        return self.one(
            None,
            "",
            "<html>",
            '{"error": "slow down"}',
            "[null]",
            "[{}, 1]",
            *malformed,
        )

    def responses(self) -> list[Row]:
        def make_response(
            fetch_id: int,
            kind: str,
            request_url: str,
            page_no: int | None,
            payload: object,
        ) -> Row:
            return {
                "fetch_id": fetch_id,
                "kind": kind,
                "url": request_url,
                "page_no": page_no,
                "fetched_at": BASE_TIMESTAMP,
                "body": self.body(payload),
            }

        def make_lead() -> Row:
            row = self.lead()
            row["company_id"] = self.one(row["company_id"], 10000000001)
            row["history"] = self.one(*[row["history"]] * 4, "none", {"timestamp": 1})
            return self.members(row, {**LEAD_FIELDS, "editionsHistory": "history"})

        def make_inbox_page() -> Row:
            messages = self.some(
                lambda: self.members(self.message(), MESSAGE_FIELDS), 5
            )
            element = {"snapshotData": messages + messages[:1]}
            elements = self.one(
                None, [], [{}], [{}, element], [element, element], *[[element]] * 9
            )
            total = self.one(None, "3", 2.5, 0, -1, 10**12, *[self.randint(1, 5)] * 9)
            return {"paging": {"total": total}, "elements": elements}

        def make_listing_page(page_index: int) -> Row:
            rows = self.some(
                lambda: {"id": self.randint(1, 10**10), "profile_key": self.key()}, 3
            )
            next_url = self.one(
                None, "", f"page{self.randint(0, 12)}", *[f"page{page_index + 1}"] * 12
            )
            return {"next": next_url, "results": self.one(None, rows, rows, rows)}

        responses = []
        for fetch_id in range(40):
            records = self.some(lambda: self.members(self.record(), RECORD_FIELDS), 6)
            responses.append(
                make_response(fetch_id, "result", self.result_link(), 0, records)
            )
        for fetch_id in range(14):
            responses.append(
                make_response(
                    fetch_id,
                    "leads",
                    f"list{self.randint(1, 12)}",
                    0,
                    self.some(make_lead, 6),
                )
            )
            for page_no in [
                0,
                1,
                *self.some(lambda: self.one(None, -1, 0, 1, 2, 3, 4, 5), 7),
            ]:
                responses.append(
                    make_response(
                        fetch_id, "inbox", "inbox", page_no, make_inbox_page()
                    )
                )
            for page_index in [
                *range(self.randint(0, 11)),
                *self.some(lambda: self.randint(0, 3), 3),
            ]:
                page_no = 0 if page_index == 0 and self.random() < 0.8 else None
                responses.append(
                    make_response(
                        fetch_id,
                        "contacts",
                        f"page{page_index}",
                        page_no,
                        make_listing_page(page_index),
                    )
                )
        return responses

    def call(self) -> Row:
        def make_item() -> object:
            key = self.one(
                7, self.key(), *[f"sent{self.randint(1, 150)}"] * 2, self.key()
            )
            valid_id = 2**33 + self.randint(0, 400)
            row_id = self.one(None, "7", 7.0, 1e30, True, 2**63, *[valid_id] * 12)
            fields = {"id": row_id, "profile_key": key, "full_name": self.name()}
            return self.one(None, json.dumps(fields), [fields], {}, *[fields] * 16)

        def make_rejection() -> object:
            position = self.one("0", 0.0, -1, 0, 0, 1, 1, 2)
            return self.one(
                0, *[{"position": position, "reason": self.one(5, "a", "b")}] * 5
            )

        action = self.one("create", "create", "update", "list", "delete")
        response = {
            "items": self.some(make_item, 3),
            "results": self.some(make_item, 3),
        }
        response["rejected"] = self.some(make_rejection, 2)
        return {
            "called_at": BASE_TIMESTAMP,
            "action": action,
            "request_body": self.body(
                {"items": self.one({}, "", *[self.some(make_item, 5)] * 18)}
            ),
            "status": self.one(None, 200, 299, 300, 400, 400, 429, 499, 500),
            "response_body": self.body(response),
        }

    def listing(self, call_id: int, contacts: list[Row]) -> Row:
        """Build a valid list response in which existing rows may change keys and new rows reuse them."""
        existing = [
            (row["row_id"], row["profile_key"]) for row in self.sample(contacts, 12)
        ]
        results = [(row_id, self.one(key, self.key())) for row_id, key in existing]
        results += [(self.randint(1, 99), self.key()) for _ in range(12)]
        body = json.dumps(
            {"results": [{"id": row_id, "profile_key": key} for row_id, key in results]}
        )
        return {
            "call_id": call_id,
            "action": "list",
            "status": 200,
            "response_body": body,
        }

    def with_repeats(self, rows: list[Row]) -> list[Row]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def numbered(self, id_column: str, rows: list[Row]) -> list[Row]:
        return [
            {**row, id_column: row_id} for row, row_id in zip(rows, self.ids(len(rows)))
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    gen = _RandomDataGenerator(seed)

    def make_rows(factory, count: int) -> list[Row]:
        return gen.with_repeats([factory() for _ in range(count)])

    records = [
        {**row, "snapshot_no": gen.one(1, 2, 5, 6)}
        for row in make_rows(gen.record, 360)
    ]
    tables = {
        "engagements": gen.numbered("record_id", records),
        "leads": gen.numbered("lead_id", make_rows(gen.lead, 70)),
        "messages": gen.numbered("message_id", make_rows(gen.message, 300)),
        "contacts": gen.numbered("row_id", make_rows(gen.contact, 50)),
        "contact_imports": gen.numbered("import_id", make_rows(gen.imported, 750)),
        "crm_people": gen.with_repeats(
            gen.numbered("crm_id", make_rows(gen.crm_person, 45))
        ),
        "connections": make_rows(gen.connection, 10),
        "dispositions": gen.with_repeats(
            gen.numbered("decision_id", make_rows(gen.decision, 110))
        ),
        "scrape_runs": gen.numbered("run_id", make_rows(gen.run, 80)),
        "saved_responses": gen.numbered("response_id", gen.responses()),
        "host_calls": gen.numbered("call_id", make_rows(gen.call, 200)),
        "erasure_requests": gen.numbered(
            "request_id", [{"profile_url": u} for u in ERASURE_SUBJECTS]
        ),
    }
    tables["host_calls"] += [
        gen.listing(call_id, tables["contacts"]) for call_id in range(5)
    ]
    return tables
