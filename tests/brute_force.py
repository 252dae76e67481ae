"""A slow, obviously-correct model of the jobs, in plain Python.

It reads the same Parquet tables with pyarrow and recomputes results row by
row with Python's json module and exact fractions, sharing no code with the
library, so tests can compare the Spark jobs against it.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq

HEAT = (-8.784695, 1.61139411, 2.338549, -0.14611605, -0.012308094, -0.016424828,
        0.002211732, 0.00072546, -0.000003582)
MEASURES = ("temperature_2m", "apparent_temperature", "relative_humidity_2m", "precipitation",
            "wind_speed_10m", "wind_gusts_10m", "pressure_msl", "cloud_cover")
TRANSPORT = ("timeout", "connection_error", "http_error", "request_error")
_TIME = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?", re.ASCII)
_DEC = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def read(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, datetime) and v.tzinfo is not None:
                r[k] = v.replace(tzinfo=None)
    return rows


@dataclass
class Num:
    """A JSON number token, kept as written."""
    text: str


def loads(body: str):
    return json.loads(body, parse_float=Num, parse_int=Num, parse_constant=Num)


def valid_time(t) -> bool:
    if not isinstance(t, str) or not _TIME.fullmatch(t):
        return False
    try:
        parse_time(t)
    except ValueError:
        return False
    return True


def parse_time(t: str) -> datetime:
    fmt = "%Y-%m-%dT%H:%M:%S" if len(t) == 19 else "%Y-%m-%dT%H:%M"
    return datetime.strptime(t, fmt)


def element_text(e):
    if e is None:
        return None
    if isinstance(e, str):
        return e
    if isinstance(e, Num):
        return e.text
    if isinstance(e, bool):
        return "true" if e else "false"
    return json.dumps(e, separators=(",", ":"), default=lambda n: n.text)


def decimal_of(text):
    """Exact decimal value of text, or None when it is not a finite decimal number."""
    if text is None or not _DEC.fullmatch(text):
        return None
    d = Decimal(text.strip())
    return d if d.is_finite() and math.isfinite(float(d)) else None


def code_of(text):
    d = decimal_of(text)
    return int(d) if d is not None and d == d.to_integral_value() else None


class Model:
    def __init__(self, folder: str):
        self.payloads_raw = read(folder, "payloads")
        self.locations = read(folder, "locations")
        self.fetch_runs = read(folder, "fetch_runs")
        hv = read(folder, "hourly_variables")
        self.variables = [r["variable"] for r in sorted(hv, key=lambda r: r["position"]) if r["requested"]]
        seen, self.payloads = set(), []
        for p in self.payloads_raw:
            if p["payload_id"] not in seen:
                seen.add(p["payload_id"])
                self.payloads.append(p)
        self.loc = {r["city_name"]: r for r in self.locations}
        self.decoded = [self._decode(p) for p in self.payloads]

    def _decode(self, p: dict) -> dict:
        out = dict(p)
        doc, ok_json = None, True
        try:
            doc = loads(p["body"]) if p["body"] is not None else None
            ok_json = p["body"] is not None
        except ValueError:
            ok_json = False
        hourly = doc.get("hourly") if isinstance(doc, dict) else None
        time = hourly.get("time") if isinstance(hourly, dict) else None
        out["hours"] = len(time) if isinstance(time, list) else 0
        out["hourly"] = hourly if isinstance(hourly, dict) else None
        if p["status"] != "ok":
            status = p["status"]
        elif not ok_json:
            status = "invalid_json"
        elif not isinstance(hourly, dict):
            status = "missing_hourly"
        elif not isinstance(time, list) or not time:
            status = "empty_series"
        elif any(isinstance(hourly.get(v), list) and len(hourly[v]) != len(time) for v in self.variables):
            status = "ragged"
        elif not all(valid_time(t) for t in time):
            status = "bad_time"
        else:
            status = "ok"
        out["decoded_status"] = status
        out["fetched"] = p["status"] == "ok" and status not in ("invalid_json", "missing_hourly")
        return out

    # Stages ---------------------------------------------------------------

    def flat(self) -> list[dict]:
        rows = []
        for d in self.decoded:
            if d["decoded_status"] != "ok":
                continue
            h = d["hourly"]
            for i, t in enumerate(h["time"]):
                r = {"payload_id": d["payload_id"], "position": i + 1, "city_name": d["city_name"],
                     "time_text": t}
                for v in self.variables:
                    arr = h.get(v)
                    r[v] = element_text(arr[i]) if isinstance(arr, list) else None
                rows.append(r)
        return rows

    def readings(self) -> list[dict]:
        """Typed, located rows with exact decimals in '_exact'."""
        by_id = {d["payload_id"]: d for d in self.decoded}
        out = []
        for f in self.flat():
            loc = self.loc.get(f["city_name"])
            if loc is None:
                continue
            p = by_id[f["payload_id"]]
            ts = parse_time(f["time_text"])
            r = {"city_name": f["city_name"], "latitude": loc["latitude"], "longitude": loc["longitude"],
                 "timestamp": ts, "date": ts.date(), "hour": ts.hour, "payload_id": f["payload_id"],
                 "position": f["position"], "run_id": p["run_id"], "requested_at": p["requested_at"],
                 "received_at": p["received_at"], "_exact": {}}
            for m in MEASURES:
                d = decimal_of(f.get(m))
                r[m] = None if d is None else float(d)
                r["_exact"][m] = d
            r["weather_code"] = code_of(f.get("weather_code"))
            out.append(r)
        return out

    @staticmethod
    def derive(rows: list[dict]) -> list[dict]:
        groups: dict = {}
        for r in rows:
            groups.setdefault((r["city_name"], r["date"]), []).append(r)
        for rs in groups.values():
            vals = [r["_exact"]["temperature_2m"] for r in rs if r["_exact"]["temperature_2m"] is not None]
            mean = Fraction(sum(vals, Decimal(0))) / len(vals) if vals else None
            for r in rs:
                t, h = r["temperature_2m"], r["relative_humidity_2m"]
                if t is not None and h is not None and t >= 27 and h >= 40:
                    c = HEAT
                    p = (c[0] + c[1] * t + c[2] * h + c[3] * t * h + c[4] * t * t + c[5] * h * h
                         + c[6] * t * t * h + c[7] * t * h * h + c[8] * t * t * h * h)
                    r["heat_index"] = round(p * 10) / 10
                else:
                    r["heat_index"] = t
                x = r["_exact"]["temperature_2m"]
                r["temp_deviation_from_daily_mean"] = (
                    None if x is None else float(Fraction(round((Fraction(x) - mean) * 100), 100)) + 0.0)
                code = r["weather_code"]
                r["is_severe_weather"] = code is not None and 65 <= code <= 99
        return rows

    def hourly_table(self) -> list[dict]:
        return self.derive(self.readings())

    def current(self) -> list[dict]:
        best: dict = {}
        for r in self.readings():
            key = (r["city_name"], r["timestamp"])
            rank = (r["requested_at"], r["payload_id"], r["position"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, r)
        rows = [dict(v[1]) for v in best.values()]
        for r in rows:
            r["fetched_at"] = r["received_at"]
        return self.derive(rows)

    # Reports --------------------------------------------------------------

    @staticmethod
    def _round_away(q: Fraction, digits: int) -> float:
        scaled = q * 10 ** digits
        mag = math.floor(abs(scaled) + Fraction(1, 2))
        return float(Fraction(mag if scaled >= 0 else -mag, 10 ** digits)) + 0.0

    @classmethod
    def _exact(cls, r, m):
        if m in r["_exact"]:
            return r["_exact"][m]
        v = r[m]
        return None if v is None else Decimal(repr(v))

    @classmethod
    def daily_summary(cls, rows: list[dict]) -> list[tuple]:
        groups: dict = {}
        for r in rows:
            groups.setdefault((r["city_name"], r["date"]), []).append(r)
        out = []
        for (city, d), rs in sorted(groups.items()):
            def vals(m):
                return [cls._exact(r, m) for r in rs if r[m] is not None]

            def mean(m):
                v = vals(m)
                return cls._round_away(Fraction(sum(v, Decimal(0))) / len(v), 1) if v else None
            t = vals("temperature_2m")
            p = vals("precipitation")
            g = vals("wind_gusts_10m")
            out.append((city, d, mean("temperature_2m"),
                        cls._round_away(Fraction(min(t)), 1) if t else None,
                        cls._round_away(Fraction(max(t)), 1) if t else None,
                        cls._round_away(Fraction(max(t) - min(t)), 1) if t else None,
                        mean("relative_humidity_2m"),
                        cls._round_away(Fraction(sum(p, Decimal(0))), 2) if p else None,
                        mean("wind_speed_10m"),
                        cls._round_away(Fraction(max(g)), 1) if g else None,
                        sum(1 for r in rs if r["is_severe_weather"]),
                        mean("heat_index")))
        return out

    @staticmethod
    def extreme_moments(rows: list[dict], k: int = 10) -> list[tuple]:
        cols = ("city_name", "timestamp", "temperature_2m", "apparent_temperature", "wind_gusts_10m",
                "precipitation", "weather_code", "heat_index", "is_severe_weather")
        keep = [r for r in rows if r["is_severe_weather"]
                or (r["wind_gusts_10m"] is not None and r["wind_gusts_10m"] > 50)
                or (r["precipitation"] is not None and r["precipitation"] > 5)]

        def desc(v):
            return (1, 0) if v is None else (0, -v)

        def asc(v):
            return (0, 0) if v is None else (1, v)
        keep.sort(key=lambda r: (desc(r["precipitation"]), desc(r["wind_gusts_10m"]), r["city_name"],
                                 r["timestamp"], asc(r["temperature_2m"]), asc(r["apparent_temperature"]),
                                 asc(r["weather_code"]), asc(r["heat_index"]), asc(r["is_severe_weather"])))
        return [tuple(r[c] for c in cols) for r in keep[:k]]


def loose_name(s: str) -> str:
    return unicodedata.normalize("NFC", s.strip()).lower()


def days(start: date, end: date):
    d = start
    while d <= end:
        yield d
        d += timedelta(days=1)
