"""Plain-Python statement of the JSON loading rules, used to check the Spark jobs.

It walks each document with the standard ``json`` module, so it shares no
code with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_NUMBER_TEXT = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


class Reject(Exception):
    def __init__(self, reason):
        super().__init__(reason)
        self.reason = reason


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Reject("duplicate_key")
    return dict(pairs)


def _bad_constant(name):
    raise ValueError(name)


def load_json(text):
    try:
        json.loads(text, parse_constant=_bad_constant)
    except (ValueError, RecursionError, TypeError):
        raise Reject("parse")
    return json.loads(text, parse_constant=_bad_constant, object_pairs_hook=_pairs)


def _number(value):
    if isinstance(value, bool):
        raise Reject("bad_value")
    if isinstance(value, (int, float)):
        return Decimal(str(value))
    if isinstance(value, str) and _NUMBER_TEXT.match(value):
        try:
            return Decimal(value)
        except InvalidOperation:
            raise Reject("bad_value")
    raise Reject("bad_value")


def to_bigint(value):
    if value is None:
        return None
    n = int(_number(value).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    if not -(2 ** 63) <= n < 2 ** 63:
        raise Reject("bad_value")
    return n


def to_double(value):
    if value is None:
        return None
    return float(_number(value))


def to_string(value):
    if value is None:
        return None
    if not isinstance(value, str):
        raise Reject("bad_value")
    return value


def to_date(value):
    if value is None:
        return None
    if not isinstance(value, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        raise Reject("bad_value")
    try:
        return dt.date.fromisoformat(value)
    except ValueError:
        raise Reject("bad_value")


PURCHASE_CONVERT = {
    "customerid": to_bigint, "name": to_string, "email": to_string, "region": to_string,
    "country": to_string, "productname": to_string, "productbrand": to_string,
    "category": to_string, "quantity": to_bigint, "priceperunit": to_double,
    "totalsales": to_double, "purchasemode": to_string, "modeofpayment": to_string,
    "purchasedate": to_date,
}


def purchase_rows(doc_id, text):
    """(rows, reason): the flat rows of a document, or its rejection reason."""
    try:
        doc = load_json(text)
        if not isinstance(doc, list) or any(not isinstance(e, dict) for e in doc):
            raise Reject("not_array")
        rows = []
        for pos, element in enumerate(doc):
            row = {"doc_id": doc_id, "pos": pos}
            for key, convert in PURCHASE_CONVERT.items():
                row[key] = convert(element.get(key))
            rows.append(row)
        return rows, None
    except Reject as r:
        return [], r.reason


def company_rows(report_id, text):
    try:
        doc = load_json(text)
        if not isinstance(doc, dict):
            raise Reject("not_object")
        rows = []
        companies = doc.get("companies")
        for c, cv in (companies.items() if isinstance(companies, dict) else []):
            if not isinstance(cv, dict):
                continue
            base = {"report_id": report_id, "companies": c,
                    "sales_period": cv.get("sales_period") if not isinstance(cv.get("sales_period"), (dict, list)) else None,
                    "total_revenue": to_double(cv.get("total_revenue")),
                    "total_units_sold": to_double(cv.get("total_units_sold"))}
            regions = cv.get("regions")
            for r, rv in (regions.items() if isinstance(regions, dict) else []):
                if not isinstance(rv, dict):
                    continue
                total_sales = to_double(rv.get("total_sales"))
                products = rv.get("products")
                for p, pv in (products.items() if isinstance(products, dict) else []):
                    pv = pv if isinstance(pv, dict) else {}
                    rows.append(dict(base, regions=r, total_sales=total_sales, products=p,
                                     units_sold=to_double(pv.get("units_sold")),
                                     revenue=to_double(pv.get("revenue"))))
        return rows, None
    except Reject as r:
        return [], r.reason
