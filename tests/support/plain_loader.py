"""Pure-Python reference implementation of the loading rules, used to verify the Spark jobs."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from payment_insights.sources.schemas import BOOLEAN, DATE, ID, INTEGER, TEXT, TIME

_BOOLEANS = {"true": True, "t": True, "false": False, "f": False}


def _mask_digits(text):
    return "".join("9" if char in "0123456789" else char for char in text)


def _require(condition):
    if not condition:
        raise ValueError


def _parse(field, text):
    if field.type in (ID, TEXT) or text is None:
        return text
    text = text.strip(" ")
    if not text:
        return field.default
    if field.type == BOOLEAN:
        _require(text.lower() in _BOOLEANS)
        return _BOOLEANS[text.lower()]
    if field.type == DATE:
        _require(_mask_digits(text) == "9999-99-99")
        return datetime.strptime(text, "%Y-%m-%d").date()
    if field.type == TIME:
        timestamp, separator, fraction = text.replace("T", " ").partition(".")
        _require(_mask_digits(timestamp) == "9999-99-99 99:99:99")
        return datetime.strptime(
            f"{timestamp}.{fraction if separator else 0}", "%Y-%m-%d %H:%M:%S.%f"
        )

    parts = _mask_digits(text).removeprefix("-").split(".")
    _require(all(set(part) == {"9"} for part in parts) and len(parts) <= 2)
    if field.type == INTEGER:
        _require(-(2**31) <= int(text) < 2**31)
        return int(text)
    _require(abs(Decimal(text)) < 10 ** (field.type.precision - 2) - Decimal("0.005"))
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def validate_line(spec, line):
    """Return (rejection reason, None) for an invalid line, or (None, parsed values) otherwise."""
    if line[spec.key] is None:
        return "null_key", None
    try:
        values = tuple(_parse(field, line[field.name]) for field in spec.fields)
    except ValueError:
        return "bad_value", None
    if any(len(line[f.name] or "") > f.max_length for f in spec.fields if f.max_length):
        return "too_long", None
    return None, values


def load(spec, existing_rows, lines, parent_keys):
    """Upsert the latest valid line per key and return (outcomes by line ID, merged rows by key).

    `parent_keys` maps each parent table to its known keys for foreign key validation.
    """
    merged = {row[0]: tuple(row) for row in existing_rows}
    outcomes, upserted_keys = {}, set()
    for line in sorted(lines, key=lambda line: -line.line_id):
        outcome, values = validate_line(spec, line)
        key = line[spec.key]
        if outcome is None:
            if any(
                line[f.name] not in {None, *parent_keys[f.parent]}
                for f in spec.foreign_keys
            ):
                outcome = "missing_parent"
            elif key in upserted_keys:
                outcome = "superseded"
            else:
                outcome = "updated" if key in merged else "inserted"
                merged[key] = values
                upserted_keys.add(key)
        outcomes[line.line_id] = outcome
    return outcomes, merged
