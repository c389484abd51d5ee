"""Small test tables in which nearly every row is an edge case. All data, including malformed text, is synthetic.

Values are sampled from short lists, so ties, boundary timestamps, nulls and duplicates are common. Keys are
skewed: one hot key accounts for about a third of each table.
"""

import json
import random
from datetime import datetime, timedelta

from lendpulse.vocabulary import DEFAULT_VOCABULARY

DAYS = """1969-12-31 2021-03-14 2021-11-04 2021-11-07 2021-11-30 2021-12-01 2021-12-02 2021-12-03 2022-01-02
    2022-01-31 2022-02-01 2022-02-02 2022-02-21 2022-02-23 2022-02-24 2022-02-24 2022-02-27 2022-02-28
    2022-03-01 2022-03-02 2022-03-03 2022-03-03 2022-03-04 2022-04-01""".split()
TIMES_OF_DAY = "00:00 00:00 00:00:00.000001 00:30 02:30 09:07:30 09:45 23:59 23:59:30 23:59:59 23:59:59.5".split()
LOAN_STATUSES = [
    *DEFAULT_VOCABULARY.outstanding,
    *DEFAULT_VOCABULARY.charged_off,
    "Paid Off",
    "NEW LOAN",
    "New Loan ",
    "",
    " ",
    None,
]
PAYMENT_STATUSES = ["Checked"] * 5 + [
    "Rejected",
    "Rejected",
    "None",
    "Pending",
    "checked",
    "",
    None,
]
STORES = [name for _, name in DEFAULT_VOCABULARY.stores] * 3 + [
    "ST01-LeadBuy-ELW",
    "st02-organic-elw  ",
    "Buzón/a=b%20*",
    "007",
    "long " * 80,
    "",
    " ",
    None,
]
AMOUNTS = ["100.00", "0.01", "250.55", "-20.10", "0", "9999999999999.99", None]
AGENTS = ["ana", "ana", "ana", "Ana", "ana ", "zoë", "𝒶da", "ｂen", "", None]
COUNTERS = [
    '{"logged": 900, "occupation": 450}',
    '{"logged": 800, "occupation": 100}',
    '{"logged": 1000, "occupation": 950.5}',
    '{"logged": 100, "occupation": 200}',
    '{"logged": "600", "occupation": "-12.5"}',
    ' {"occupation": 1e2, "logged": 3.5e2} ',
    '{"logged": 900}',
    '{"logged": 900, "occupation": "NaN"}',
    '{"logged": 900, "occupation": [5]}',
    '{"logged": true, "occupation": 901}',
    '{"logged": "12d"}',
    '{"logged": 0, "occupation": 5}',
    '{"Logged": 900, "queues": [{"logged": 5}]}',
    '{"logged": 900, "occupation": 1} trailing',
    '{"logged": 900, "occupation": 1}]',
    '{"logged": 900, "occupation": 1},{}',
    '{"logged": 900, "occupation": 1},null] junk',
    '{"logged": 900, "occ',
    "{'logged': 900}",
    '[{"logged": 900}]',
    "null",
    "",
    None,
]
SERIES = [
    {"labels": ["a", "ñ 📞"], "datasets": [1, 2.5]},
    {"datasets": [1e21, None, "3", True], "labels": [None, 5]},
    {"labels": ["only", 'quo"te\n', ["x"]]},
    {"labels": "[1]", "datasets": {"a": 1}},
    {"labels": [], "datasets": []},
    {},
    [1],
    '{"labels": ["text"]}',
]


def generate_edge_case_tables(seed):
    """Generate edge-case rows for every declared relation."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_timestamp():
        return f"{pick(DAYS)} {pick(TIMES_OF_DAY)}"

    def make_nullable_timestamp():
        return make_timestamp() if rng.random() < 0.93 else None

    def make_skewed_key(count):
        return pick([1] * 7 + [None] + [rng.randint(-2, count + 5) for _ in range(12)])

    def make_loan_number():
        key = make_skewed_key(60)
        return (
            None
            if key is None
            else pick([f"{key:09d}"] * 12 + [str(key), "", "o'k=1 "])
        )

    def make_call_params():
        loan_number = make_loan_number() or ""
        lead_age = pick(
            ["0", "1", "2", "3", "9", "12", "", "-1", "?", "٣", "📞", "a=7", "4\n"]
        )
        standard = f"loan={loan_number}:src=web:days={lead_age}:try=1"
        variants = [
            f"loan={loan_number}:days={lead_age}",
            f"xloan=5:loan={loan_number}:{lead_age}:loan=9:",
            f"LOAN={loan_number}",
            "loan=:loan=1",
        ]
        return pick([standard] * 10 + variants + ["", "::", None])

    def make_application():
        timestamp = f"{pick(DAYS)} 02:30:09{pick(['', '.0', '.123456'])}"
        invalid_timestamps = [
            "2022-02-30 10:00:00",
            "2022-02-01T10:00:00",
            "0000-00-00 00:00:00",
            f"{timestamp}\n",
            20220201,
        ]
        fields = [
            ("DisplayNumber", pick([make_loan_number()] * 15 + [7, ["7"]])),
            (
                "DateApplicationReceived",
                pick([timestamp] * 30 + invalid_timestamps + [None]),
            ),
            (
                "LoanAmount",
                pick([300, 10.125, -10.125, 0.004, None] * 4 + ["5", True, 1e20]),
            ),
        ]
        lowercase_fields = [(name.lower(), value) for name, value in fields]
        return dict(
            pick(
                [fields] * 12
                + [
                    lowercase_fields,
                    fields[::-1],
                    fields[:2],
                    [*fields, ("Note", {"a": 1})],
                ]
            )
        )

    def to_fuzzed_json(payload):
        text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
        return pick(
            [text] * 20
            + [text[:-1], f"{text} x", f"[{text}]", "<html>", "null", "", None]
        )

    def make_reply():
        applications = [make_application() for _ in range(pick([0, 1, 1, 2, 5]))]
        return pick(
            [applications] * 12
            + [[*applications, None], [*applications, 5], make_application()]
        )

    def make_dashboard_doc():
        metrics = [
            "productivity",
            "fpd",
            "manual_targets",
            "Manual_Targets",
            "a/b,c",
            "",
            "m" * 300,
        ]
        screens = {
            name: {metric: pick(SERIES) for metric in metrics}
            for name in ("screen2", "screen4", "ñ")
        }
        return {**screens, "screen3": {"labels": [], "datasets": []}, "note": "text"}

    def make_rows(count, make_row, duplicates=False):
        rows = [make_row(row_id) for row_id in range(1, count + 1)]
        if duplicates:
            rows += rng.choices(rows, k=count // 10) + [rows[0]] * (count // 5)
        return rng.sample(rows, len(rows))

    def make_borrower(client_id):
        phone = pick(
            [
                f"555-01{rng.randrange(70):02d}",
                f"(555) 01{rng.randrange(70):02d}",
                "000",
                "n/a",
                None,
            ]
        )
        email = pick(
            [
                f"p{rng.randrange(60)}@example.test",
                f" P{rng.randrange(60)}@EXAMPLE.test",
                "5550101",
                "",
            ]
        )
        return (
            client_id,
            make_nullable_timestamp(),
            phone,
            email,
            pick(AMOUNTS),
            pick(["weekly", "monthly", None]),
        )

    def make_loan(loan_id):
        renewed_loan_id = pick(
            [loan_id - 1] * 6
            + [loan_id, loan_id + 1, make_skewed_key(150), make_skewed_key(150), None]
        )
        timestamps = [make_nullable_timestamp() for _ in range(4)]
        return (
            loan_id,
            make_skewed_key(120),
            make_loan_number(),
            pick(STORES),
            pick(LOAN_STATUSES),
            *timestamps,
            pick(AMOUNTS),
            renewed_loan_id,
        )

    def make_history_entry(entry_id):
        return (
            entry_id,
            make_skewed_key(150),
            make_nullable_timestamp(),
            pick(LOAN_STATUSES),
            pick(AMOUNTS),
            pick(AMOUNTS),
            make_nullable_timestamp(),
            make_timestamp(),
        )

    def make_payment(payment_id):
        debit = pick([1, 1, 1, 1, 1, -1, 0, None])
        method = pick(["ACH", "Card", "ach", "", None])
        return (
            payment_id,
            make_skewed_key(150),
            make_nullable_timestamp(),
            debit,
            pick(PAYMENT_STATUSES),
            make_nullable_timestamp(),
            pick(AMOUNTS),
            method,
            make_timestamp(),
        )

    def make_call(call_id):
        campaign = pick(
            [
                *DEFAULT_VOCABULARY.loan_campaigns,
                "COLLECT->",
                "COLLECT->",
                "loans<-",
                None,
            ]
        )
        outcome = pick(["ANSWERED", "ANSWERED", "BUSY", None]), pick(
            [-1, 0, 1, 450, 900, 1800, 90_000, None]
        )
        return (
            call_id,
            make_nullable_timestamp(),
            campaign,
            pick([*AGENTS, *DEFAULT_VOCABULARY.dialers]),
            make_call_params(),
            *outcome,
            make_timestamp(),
        )

    def make_agent_stats(_):
        near_week_boundary = datetime(2022, 2, 27, 12) + timedelta(
            minutes=15 * rng.randrange(96)
        )
        return (
            pick(AGENTS),
            pick([make_nullable_timestamp(), near_week_boundary]),
            pick(COUNTERS + COUNTERS[:6]),
        )

    def make_assignment(assignment_id):
        site = pick(
            ["Peña", "Peña", "PEÑA ", "north", "North", "𝒶nnex", "ｂay", " ", None]
        )
        return (
            assignment_id,
            pick([*AGENTS, " ZOË", "idle"]),
            site,
            make_nullable_timestamp(),
        )

    return {
        "borrowers": make_rows(120, make_borrower),
        "loans": make_rows(150, make_loan),
        "loan_history": make_rows(900, make_history_entry, duplicates=True),
        "payments": make_rows(1500, make_payment, duplicates=True),
        "calls": make_rows(1500, make_call, duplicates=True),
        "agent_stats": make_rows(800, make_agent_stats, duplicates=True),
        "leads": make_rows(
            300,
            lambda _: (make_loan_number(), make_nullable_timestamp()),
            duplicates=True,
        ),
        "lead_records": make_rows(
            200,
            lambda record_id: (
                record_id,
                pick(DAYS[-3:]),
                to_fuzzed_json(make_application()),
            ),
            duplicates=True,
        ),
        "source_replies": make_rows(
            200,
            lambda reply_id: (reply_id, make_timestamp(), to_fuzzed_json(make_reply())),
        ),
        "dashboard_docs": make_rows(
            12,
            lambda doc_id: (
                doc_id,
                pick(DAYS[:3]),
                to_fuzzed_json(make_dashboard_doc()) if doc_id < 11 else "{",
            ),
        ),
        "agent_roster": make_rows(80, make_assignment, duplicates=True),
    }
