"""Plain-Python consolidation of ledger lines, written independently for cross-checking.

It uses the standard ``csv`` module for field splitting and ``decimal`` for
money, one member at a time, so it is only suited to small inputs.
"""

from __future__ import annotations

import csv
import datetime
import re
from decimal import ROUND_HALF_UP, Decimal

ROLES = ("operator_id", "opening_balance", "closing_balance")


def parse_period(name):
    name = name.lower().replace(".zip", "").replace("-", "_").replace(".", "_")
    tokens = name.split("_")
    year = quarter = None
    for i, t in enumerate(tokens):
        if re.fullmatch(r"[0-9]{4}", t):
            year = int(t)
        if re.match(r"[0-9]t", t):
            quarter = int(t[0])
            if re.fullmatch(r"[0-9]t[0-9]{4}", t):
                year = int(t[2:])
        if re.fullmatch(r"[0-9]+", t) and i + 1 < len(tokens) and tokens[i + 1].startswith("trimestre"):
            quarter = int(t)
    return year, quarter


def header_name(h):
    x = h.strip().lower()
    if "data" in x or x.startswith("dt"):
        return "entry_date"
    if "conta" in x:
        return "account_code"
    if "desc" in x:
        return "description"
    if "reg" in x and "ans" in x:
        return "operator_id"
    if "saldo" in x and "inicial" in x:
        return "opening_balance"
    if "saldo" in x and "final" in x:
        return "closing_balance"
    return h


def split(line, delimiter):
    return next(csv.reader([line], delimiter=delimiter, quotechar='"', doublequote=True))


def money(text):
    if text is None:
        return None
    s = text.strip().replace(",", ".")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s):
        return None
    v = Decimal(s).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 18 else None


def date(text):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        fmt = "%Y-%m-%d"
    elif re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        fmt = "%d/%m/%Y"
    else:
        return None
    try:
        return datetime.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


def consolidate(lines):
    """``lines``: iterable of (archive, member, line_no, line).  Returns (rows, rejected)."""
    members = {}
    for a, m, n, text in lines:
        members.setdefault((a, m), []).append((n, text))
    rows, rejected = [], {}
    for (a, m), items in members.items():
        items = sorted((n, t[:-1] if t.endswith("\r") else t) for n, t in items)
        head = [t for n, t in items if n == 1]
        if not m.lower().endswith(".csv"):
            rejected[(a, m)] = "not_csv"
            continue
        header = head[0].removeprefix("\ufeff") if head else ""
        delimiter = next((d for d in ";,\t|" if len(split(header, d)) >= 2), None) if header else None
        if delimiter is None:
            rejected[(a, m)] = "no_delimiter"
            continue
        year, quarter = parse_period(m.split("/")[-1])
        if year is None or quarter is None:
            rejected[(a, m)] = "no_period"
            continue
        if not 1 <= quarter <= 4:
            rejected[(a, m)] = "quarter_out_of_range"
            continue
        names = [header_name(x) for x in split(header, delimiter)]
        if len(set(names)) < len(names):
            rejected[(a, m)] = "duplicate_role"
            continue
        if not all(r in names for r in ROLES):
            rejected[(a, m)] = "missing_column"
            continue
        pos = {r: names.index(r) for r in names}
        for n, text in items:
            if n == 1 or text == "":
                continue
            fields = split(text, delimiter)

            def get(role, fields=fields):
                return fields[pos[role]] if role in pos and pos[role] < len(fields) else None

            op = get("operator_id")
            op = (op.strip() or None) if op is not None else None
            opening, closing = money(get("opening_balance")), money(get("closing_balance"))
            amount = closing - opening if opening is not None and closing is not None else None
            if "entry_date" in pos:
                raw = get("entry_date")
                d = date(raw.strip()) if raw is not None else None
                mismatch = d is None or d.year != year or (d.month - 1) // 3 + 1 != quarter
            else:
                mismatch = False
            suspicious = (amount is not None and amount <= 0) or mismatch
            rows.append((a, m, n, op, None, year, quarter, amount, suspicious))
    return rows, rejected
