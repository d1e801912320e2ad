"""Plain-Python versions of the parsing and profiling rules, used as test oracles.

They run row by row on the driver over small test tables only; the library
never uses them.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from datetime import datetime

RIDERSHIP_FIELDS = (
    "transit_timestamp", "transit_mode", "station_complex_id", "station_complex", "borough",
    "payment_method", "fare_class_category", "ridership", "transfers", "latitude", "longitude",
    "georeference",
)


def split_doubled(line: str) -> list[str]:
    """Fields of a CSV line with ``"`` quotes and doubled inner quotes."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed, j = True, j + 1
                    break
                buf.append(line[j])
                j += 1
            if closed:
                k = line.find(",", j)
                k = n if k < 0 else k
                buf.append(line[j:k])
                j = k
            fields.append("".join(buf))
            i = j
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


_DIGITS = re.compile(r"[+-]?[0-9]+")


def _parse_ts(text: str):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)", text)
    if not m:
        return None
    mo, d, y, h, mi, s, ap = m.groups()
    h = int(h)
    if not 1 <= h <= 12:
        return None
    h = h % 12 + (12 if ap == "PM" else 0)
    try:
        return datetime(int(y), int(mo), int(d), h, int(mi), int(s))
    except ValueError:
        return None


def _float(text: str):
    try:
        return float(text)
    except ValueError:
        return None


def profile(lines: list[str]) -> Counter:
    """The ridership profile as a Counter keyed by (category, key)."""
    out = Counter()
    for line in lines:
        f = [x.strip() for x in split_doubled(line)]
        if f[0] == "transit_timestamp":
            continue
        if len(f) != 12:
            out["row_count_issue", "incomplete_rows"] += 1
            continue
        out["total_records", "count"] += 1
        rec = dict(zip(RIDERSHIP_FIELDS, f))
        for name, value in rec.items():
            missing = value.lower() in ("", "null", "na", "n/a")
            out["missing_values" if missing else "non_missing_values", name] += 1
        ts_text = rec["transit_timestamp"]
        if ts_text:
            ts = _parse_ts(ts_text)
            out["timestamp_validation", "valid" if ts else "invalid"] += 1
            if ts:
                out["hourly_distribution", f"{ts.hour:02d}"] += 1
                out["daily_distribution", ts.strftime("%Y-%m-%d")] += 1
                out["day_of_week", ts.strftime("%A")] += 1
        for name, cat in (("transit_mode", "transit_mode_dist"), ("borough", "borough_dist"),
                          ("payment_method", "payment_method_dist"), ("fare_class_category", "fare_class_dist"),
                          ("station_complex", "station_dist")):
            if rec[name]:
                out[cat, rec[name]] += 1
        for name in ("ridership", "transfers"):
            text = rec[name]
            if not text:
                continue
            cleaned = text.replace(",", "")
            ok = bool(_DIGITS.fullmatch(cleaned))
            out[f"{name}_validation", "valid" if ok else "invalid"] += 1
            if not ok:
                continue
            v = int(cleaned)
            out[f"{name}_sum", "total"] += v
            if name == "ridership":
                b = ("zero" if v == 0 else "low_1-10" if v <= 10 else "medium_11-50" if v <= 50
                     else "high_51-200" if v <= 200 else "very_high_200+")
                out["ridership_category", b] += 1
                if v > 5000:
                    out["ridership_outliers", "extremely_high"] += 1
            else:
                b = "no_transfers" if v == 0 else "low_1-5" if v <= 5 else "high_6+"
                out["transfers_category", b] += 1
        if rec["latitude"] and rec["longitude"]:
            lat, lon = _float(rec["latitude"]), _float(rec["longitude"])
            ok = lat is not None and lon is not None and 40 <= lat <= 41.5 and -75 <= lon <= -73
            out["coordinate_validation", "valid" if ok else "invalid"] += 1
        sid = rec["station_complex_id"]
        if sid:
            ok = bool(_DIGITS.fullmatch(sid))
            out["station_id_validation", "valid" if ok else "invalid"] += 1
            if ok:
                out["unique_stations", sid] += 1
        key = "|".join(rec[c] for c in ("transit_timestamp", "station_complex_id", "payment_method",
                                         "fare_class_category"))
        out["duplicate_check", key] += 1
    # Sums can be zero while the key still occurs; keep every observed key.
    return out


def report(metrics: dict, limit: int = 20, edge: int = 5) -> list[tuple]:
    """The profile report rows (position, category, key, count)."""
    by_cat: dict[str, list] = {}
    for (cat, key), count in metrics.items():
        by_cat.setdefault(cat, []).append((key, count))
    rows = []
    if "non_missing_values" in by_cat:
        rows += [("non_missing_values", k, c) for k, c in sorted(by_cat.pop("non_missing_values"))]
    for cat in sorted(by_cat):
        items = sorted(by_cat[cat], key=lambda kc: (-kc[1], kc[0]))
        if len(items) > limit:
            shown = items[:edge] + [(f"... [ {len(items) - 2 * edge} more items ] ...", 0)] + items[-edge:]
        else:
            shown = items
        rows += [(cat, k, c) for k, c in shown]
    return [(i, *r) for i, r in enumerate(rows, start=1)]


_NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_SPECIAL = {"nan": float("nan"), "inf": float("inf"), "+inf": float("inf"), "-inf": float("-inf"),
            "infinity": float("inf"), "+infinity": float("inf"), "-infinity": float("-inf")}


def parse_double(text: str):
    text = text.strip()
    if text.lower() in _SPECIAL:
        return _SPECIAL[text.lower()]
    return float(text) if _NUMBER.fullmatch(text) else None


def parse_count(text: str):
    cleaned = text.replace(",", "").strip()
    return int(cleaned) if _DIGITS.fullmatch(cleaned) else None


def clean_ridership(rows, centroids):
    """Clean ridership rows from (loaded_at, file_name, line_no, line) tuples and (zipcode, lat, lon) tuples."""
    best = {}
    for loaded_at, file_name, line_no, line in rows:
        f = split_doubled(line)
        if f[0] == "transit_timestamp" or len(f) != 12:
            continue
        ts = _parse_ts(f[0].strip())
        rid, tra = parse_count(f[7]), parse_count(f[8])
        lat, lon = parse_double(f[9]), parse_double(f[10])
        if ts is None or rid is None or tra is None or lat is None or lon is None:
            continue
        key = (ts, f[2], f[5], f[6])
        order = (loaded_at, file_name, line_no)
        if key not in best or order < best[key][0]:
            best[key] = (order, f, ts, rid, tra, lat, lon)
    out = []
    for _, f, ts, rid, tra, lat, lon in best.values():
        if math.isfinite(lat) and math.isfinite(lon):
            zipcode = min(((lat - c_lat) ** 2 + (lon - c_lon) ** 2, z) for z, c_lat, c_lon in centroids)[1]
        else:
            zipcode = "00000"
        out.append((ts, ts.year, ts.month, ts.day, ts.hour, ts.strftime("%A"), f[1].lower() or None,
                    f[2] or None, f[3] or None, f[4] or None, f[5].lower() or None, f[6] or None,
                    rid, tra, lat, lon, zipcode))
    return out


def clean_inspections(lines):
    """Clean inspection rows from raw lines, by the documented rules."""
    out = []
    for line in lines:
        if line == "" or line.count('"') % 2 == 1:
            continue
        raw = split_doubled(line)
        if raw[0].startswith("CAMIS") or len(raw) < 18:
            continue
        f = [x.strip() for x in raw[:18]]
        score = parse_double(f[13]) if f[13] else None
        if score is None or not math.isfinite(score):
            continue
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", f[8])
        try:
            day = datetime(int(m.group(3)), int(m.group(1)), int(m.group(2))).date() if m else None
        except ValueError:
            day = None
        if day is None or day < datetime(2015, 1, 1).date() or not f[5] or not f[10]:
            continue
        grade = f[14] or (None if score < 0 else "A" if score <= 13 else "B" if score <= 27 else "C")
        text = [v or None for v in f]
        out.append((day, text[0], text[1], text[2], text[3], text[4], text[5], f[6] or "0", text[7], text[9],
                    text[10], text[11], text[12], int(score), grade, text[17]))
    return out


REVIEW_COLUMNS = (
    ("title", "string", "title"), ("text", "string", "text"), ("offering_id", "bigint", "offering_id"),
    ("num_helpful_votes", "bigint", "num_helpful_votes"), ("review_id", "bigint", "review_id"),
    ("hotel_class", "double", "hotel_class"), ("region_id", "bigint", "region_id"), ("url", "string", "url"),
    ("type", "string", "type"), ("name", "string", "name"), ("region", "string", "region"),
    ("locality", "string", "locality"), ("street_address", "string", "street-address"),
    ("zipcode", "string", "zipcode"), ("date_reviewed", "bigint", "date_reviewed"),
    ("date_stayed", "bigint", "date_stayed"), ("service", "double", "service"),
    ("cleanliness", "double", "cleanliness"), ("overall", "double", "overall"),
    ("value_rating", "double", "value"), ("location_rating", "double", "location"),
    ("sleep_quality", "double", "sleep_quality"), ("rooms", "double", "rooms"),
    ("full_address", "string", "full_address"),
)


def _json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _cast(text, kind):
    if text is None or kind == "string":
        return text
    value = parse_double(text)
    if kind == "double":
        return value
    if value is None or not math.isfinite(value) or abs(value) >= 2 ** 63:
        return None
    return int(value)


def review_rows_all(docs):
    """Typed review rows of every parsable document with a text column."""
    out = []
    for doc in docs:
        try:
            obj = json.loads(doc)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("text"), dict):
            continue
        for key in obj["text"]:
            row = []
            for _, kind, src in REVIEW_COLUMNS:
                column = obj.get(src)
                text = _json_text(column.get(key)) if isinstance(column, dict) else None
                row.append(_cast(text or None, kind))
            out.append(tuple(row))
    return out
