"""A plain-Python statement of the ingest and change-application rules, used
to check the Spark jobs by brute force on small inputs."""

from __future__ import annotations

import json
import re
from datetime import datetime


class Invalid(ValueError):
    pass


def _pairs(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise Invalid("duplicate member")
        out[k] = v
    return out


def _constant(name):
    raise Invalid(name)


def load(text):
    """The document in ``text`` if it is exactly one JSON document, else raises."""
    if text is None:
        raise Invalid("null")
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_constant=_constant)
    except (ValueError, RecursionError) as err:
        raise Invalid(str(err)) from err


def kind(text):
    try:
        doc = load(text)
    except Invalid:
        return "malformed"
    return "object" if isinstance(doc, dict) else "not_object"


def _fits(value, dtype):
    """(typed value, rescued part or None) of a non-null JSON value."""
    if isinstance(dtype, dict):
        if not isinstance(value, dict):
            return None, value
        typed, rescued = {}, {}
        for name, sub in dtype.items():
            v = value.get(name)
            if v is None:
                typed[name] = None
                continue
            t, r = _fits(v, sub)
            typed[name] = t
            if r is not None:
                rescued[name] = r
        for name, v in value.items():
            if name not in dtype:
                rescued[name] = v
        return typed, (rescued or None)
    if dtype == "string":
        if isinstance(value, str):
            return value, None
        if isinstance(value, (dict, list)):
            return json.dumps(value, separators=(",", ":")), None
        return json.dumps(value), None
    if dtype == "int":
        if isinstance(value, int) and not isinstance(value, bool) and -2**31 <= value < 2**31:
            return value, None
        return None, value
    raise NotImplementedError(dtype)


def rescue(doc: dict, schema: dict):
    """(typed fields, rescued object or None) of one object line."""
    typed, rescued = _fits(doc, schema)
    return typed, rescued


def unwrap(obj: dict) -> dict:
    out = {}
    for k, v in obj.items():
        if isinstance(v, str):
            try:
                out[k] = load(v)
                continue
            except Invalid:
                pass
        out[k] = v
    return out


_SEQ = re.compile(r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}$")


def parse_seq(text):
    if not isinstance(text, str) or not _SEQ.match(text):
        return None
    try:
        return datetime.strptime(text, "%m-%d-%Y %H:%M:%S")
    except ValueError:
        return None


CUSTOMER_SCHEMA = {
    "customer_id": "string",
    "personal_info": {"firstname": "string", "lastname": "string",
                      "address": {"street_address": "string", "city": "string",
                                  "zip": "string", "country": "string"}},
    "operation": "string",
    "operation_date": "string",
    "activity": {"login": {"latest_login": "string", "last_loggin_IP": "string"}},
    "batch_id": "int",
}


def latest_by_key(rows, key, order):
    best = {}
    for row in rows:
        k = key(row)
        if k not in best or order(row) > order(best[k]):
            best[k] = row
    return best
