"""The decode and validation rules written out in plain Python, for comparison."""

import json
import re

from vibralert.schemas import AXES

NUMBER = re.compile(r"^\s*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)\s*$")


def _refuse_constant(text):
    raise ValueError(text)


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def _number(text):
    text = text.strip()
    if text[-1] in "dDfF" and not text.endswith("Infinity"):
        text = text[:-1]
    return float(text.replace("Infinity", "inf"))


def python_decode(payload):
    """Reason and fields of one payload, by the rules written out in plain Python."""
    if payload is None or payload == "":
        return "empty_payload", None
    try:
        obj = json.loads(payload, parse_constant=_refuse_constant)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    fields = {k: _as_text(obj.get(k)) for k in ("deviceId", "msgID", "utctime") + AXES}
    if any(fields[k] is None for k in ("deviceId", "utctime") + AXES):
        return "missing_field", fields
    if any(not NUMBER.match(fields[a]) for a in AXES):
        return "bad_number", fields
    return None, fields


PROFILE_FIELDS = {"gyroX": "GYROX", "gyroY": "GYROY", "gyroZ": "GYROZ",
                  "accX": "ACCX", "accY": "ACCY", "accZ": "ACCZ"}


def python_profiles(registry, replies):
    """(device_id -> reason or None, deviceId -> 18 values) by the profile rules."""
    answers = {}
    for device_id, status, body, replied_at in set(replies):
        answers.setdefault(device_id, set()).add((status, body, replied_at))
    forms = {}
    for device_id in registry:
        forms.setdefault(device_id.replace(":", ""), []).append(device_id)
    reasons, profiles = {}, {}
    for device_id in registry:
        got = answers.get(device_id, set())
        if not got:
            reasons[device_id] = "no_reply"
            continue
        if len(got) > 1 or len(forms[device_id.replace(":", "")]) > 1:
            reasons[device_id] = "duplicate_profile"
            continue
        status, body, _ = next(iter(got))
        if status != 200:
            reasons[device_id] = "http_error"
            continue
        try:
            records = json.loads(body, parse_constant=_refuse_constant) if body is not None else None
        except ValueError:
            records = None
        if not isinstance(records, list):
            reasons[device_id] = "malformed_body"
            continue
        if len(records) < 3:
            reasons[device_id] = "short_profile"
            continue
        values = {}
        for role, record in zip(("baseline", "limit1", "limit2"), records[:3]):
            for axis, key in PROFILE_FIELDS.items():
                text = _as_text(record.get(key)) if isinstance(record, dict) else None
                values[f"{role}_{axis}"] = _number(text) if text is not None and NUMBER.match(text) else None
        if any(v is None for v in values.values()):
            reasons[device_id] = "bad_number"
            continue
        reasons[device_id] = None
        profiles[device_id.replace(":", "")] = values
    return reasons, profiles


def jvm_double_text(x):
    """A double as the JVM prints it: shortest digits, plain between 1e-3 and 1e7."""
    import math
    from decimal import Decimal

    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign, digit_tuple, exp = Decimal(repr(x)).as_tuple()
    all_digits = "".join(map(str, digit_tuple))
    point = len(all_digits) + exp
    digits = all_digits.rstrip("0") or "0"
    lead = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return lead + "0." + "0" * (-point) + digits
        if point >= len(digits):
            return lead + digits + "0" * (point - len(digits)) + ".0"
        return lead + digits[:point] + "." + digits[point:]
    return lead + digits[0] + "." + (digits[1:] or "0") + "E" + str(point - 1)
