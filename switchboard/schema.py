"""The data model: tables, typed columns, constraints and the three channels.

Declared once here and used by the readers, the validators, the loaders and
the CSV export, so that a rule lives in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

# Table names as stored.
CALENDAR = "calendar"
CATEGORY = "category"
ACCOUNT_STATES = "account_states"
AGENTS = "agents"
ATTENDANCES = "attendances"
QA_SCORE = "qa_score"
WK_CHATS = "wk_chats"
WK_PHONE = "wk_phone"
WK_EMAIL = "wk_email"
# Logs beside the model's tables: waits for an agent and badge punches.
QUEUE_CHATS = "queue_chats"
QUEUE_PHONE = "queue_phone"
SHIFT_PUNCHES = "shift_punches"

TABLES = (CALENDAR, CATEGORY, ACCOUNT_STATES, AGENTS, ATTENDANCES, QA_SCORE,
          WK_CHATS, WK_PHONE, WK_EMAIL)
LOGS = (QUEUE_CHATS, QUEUE_PHONE, SHIFT_PUNCHES)
DIMENSIONS = (CALENDAR, CATEGORY, ACCOUNT_STATES, AGENTS)


@dataclass(frozen=True)
class Channel:
    """One contact channel: its line of business, feed table and rollup name."""

    lob: str          # line of business as written on the roster: Chat, Phone, Email
    table: str        # raw feed table
    department: str   # name used by the daily summary and the weekly rollups
    has_aht: bool     # whether the feed carries a handling time
    queue: str | None = None  # waiting log of a live channel


CHAT = Channel("Chat", WK_CHATS, "chats", True, QUEUE_CHATS)
PHONE = Channel("Phone", WK_PHONE, "calls", True, QUEUE_PHONE)
EMAIL = Channel("Email", WK_EMAIL, "emails", False)
CHANNELS = (CHAT, PHONE, EMAIL)
LIVE_CHANNELS = (CHAT, PHONE)
CHANNEL_BY_LOB = {c.lob: c for c in CHANNELS}
CHANNEL_BY_DEPARTMENT = {c.department: c for c in CHANNELS}

# Typed (conformed) schemas.  ``aht`` is conformed to whole seconds.
CONFORMED_COLUMNS = {
    CALENDAR: [("idx", "bigint"), ("dates", "date"), ("years", "int"), ("months", "int"),
               ("months_name", "string"), ("days", "int"), ("days_week", "int"),
               ("days_name", "string"), ("months_ends", "date"), ("quarters", "int"),
               ("week_start", "date"), ("week_end", "date"), ("weeks", "string"),
               ("week_year", "int"), ("month_year", "string"), ("ini_month", "string"),
               ("year_offset", "int"), ("month_offset", "int"), ("week_offset", "int")],
    CATEGORY: [("idx", "bigint"), ("category_name", "string")],
    ACCOUNT_STATES: [("idx", "bigint"), ("status_type", "string")],
    AGENTS: [("idx", "bigint"), ("first_name", "string"), ("last_name", "string"),
             ("emp_code", "string"), ("lob", "string"), ("hire_date", "bigint"),
             ("acct_status", "bigint")],
    ATTENDANCES: [("date_idx", "bigint"), ("emp_code", "string"), ("lob", "string"),
                  ("attendance_status", "string")],
    QA_SCORE: [("date_idx", "bigint"), ("emp_code", "string"), ("score1", "bigint"),
               ("score2", "bigint")],
    WK_CHATS: [("contact_id", "bigint"), ("date_idx", "bigint"), ("emp_code", "string"),
               ("catg_id", "bigint"), ("aht", "bigint"), ("rating", "int"),
               ("received_at", "timestamp_ntz")],
    WK_PHONE: [("contact_id", "bigint"), ("date_idx", "bigint"), ("emp_code", "string"),
               ("catg_id", "bigint"), ("aht", "bigint"), ("rating", "int"),
               ("received_at", "timestamp_ntz")],
    WK_EMAIL: [("contact_id", "bigint"), ("date_idx", "bigint"), ("emp_code", "string"),
               ("catg_id", "bigint"), ("rating", "int"), ("received_at", "timestamp_ntz")],
}

# Columns that may be NULL.  ``rating`` is an unanswered survey; the lob
# column of attendances is a copy of the roster and is dropped on load.
OPTIONAL_COLUMNS = {(t, "rating") for t in (WK_CHATS, WK_PHONE, WK_EMAIL)}
OPTIONAL_COLUMNS_CHECK = OPTIONAL_COLUMNS | {(ATTENDANCES, "lob")}

# Character limits of text columns (table, column) -> limit.
TEXT_LIMITS = {
    (CALENDAR, "months_name"): 3, (CALENDAR, "days_name"): 3, (CALENDAR, "weeks"): 7,
    (CALENDAR, "month_year"): 6, (CALENDAR, "ini_month"): 1,
    (CATEGORY, "category_name"): 15,
    (ACCOUNT_STATES, "status_type"): 11,
    (AGENTS, "first_name"): 50, (AGENTS, "last_name"): 50, (AGENTS, "emp_code"): 25,
    (AGENTS, "lob"): 5,
    (ATTENDANCES, "emp_code"): 25, (ATTENDANCES, "attendance_status"): 25,
    (QA_SCORE, "emp_code"): 25,
    (WK_CHATS, "emp_code"): 25, (WK_PHONE, "emp_code"): 25, (WK_EMAIL, "emp_code"): 25,
}

# Primary and unique keys of the dimensions.
UNIQUE_KEYS = {
    CALENDAR: ("idx", "dates"),
    CATEGORY: ("idx", "category_name"),
    ACCOUNT_STATES: ("idx", "status_type"),
    AGENTS: ("idx", "emp_code"),
}

# The fifteen foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    (AGENTS, "hire_date", CALENDAR, "idx"),
    (ATTENDANCES, "date_idx", CALENDAR, "idx"),
    (QA_SCORE, "date_idx", CALENDAR, "idx"),
    (WK_CHATS, "date_idx", CALENDAR, "idx"),
    (WK_PHONE, "date_idx", CALENDAR, "idx"),
    (WK_EMAIL, "date_idx", CALENDAR, "idx"),
    (AGENTS, "acct_status", ACCOUNT_STATES, "idx"),
    (ATTENDANCES, "emp_code", AGENTS, "emp_code"),
    (QA_SCORE, "emp_code", AGENTS, "emp_code"),
    (WK_CHATS, "emp_code", AGENTS, "emp_code"),
    (WK_PHONE, "emp_code", AGENTS, "emp_code"),
    (WK_EMAIL, "emp_code", AGENTS, "emp_code"),
    (WK_CHATS, "catg_id", CATEGORY, "idx"),
    (WK_PHONE, "catg_id", CATEGORY, "idx"),
    (WK_EMAIL, "catg_id", CATEGORY, "idx"),
)

# Quality-audit scores lie in this inclusive range.
SCORE_MIN, SCORE_MAX = 50, 100

# Account states that block production work: Vacation, Deactivated, Inactive.
BLOCKED_STATUS_ABOVE = 2

# Lookup values in key order: contact reasons (category 1-9) and account
# states (1-5).
CATEGORY_NAMES = ("Mobile", "Profile", "Messages", "Account", "Refunds", "Gen.Info",
                  "Password", "Payments", "Ask/Locate Info")
STATUS_TYPES = ("Active", "Supervisor", "Vacation", "Deactivated", "Inactive")
LINES_OF_BUSINESS = ("Chat", "Email", "Phone")
ATTENDANCE_STATES = ("on time", "late", "absent")
