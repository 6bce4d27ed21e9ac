"""Small hand-made inputs shared by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

# Percentile case: (tod, {date: number of identical log lines}) and the expected bands.
PERCENTILE_CELLS = {
    "00:00:00": {"2017-06-01": 1, "2017-06-02": 2, "2017-06-03": 3, "2017-06-04": 10},
    "00:00:01": {"2017-06-01": 4, "2017-06-03": 2},
    "00:00:02": {"2017-06-02": 5},
    "23:59:59": {"2017-06-01": 1, "2017-06-02": 1, "2017-06-03": 1, "2017-06-04": 5},
}
PERCENTILE_BANDS = {
    "00:00:00": (1.75, 4.75, 8.95),
    "00:00:01": (2.5, 3.5, 3.9),
    "00:00:02": (5.0, 5.0, 5.0),
    "23:59:59": (1.0, 2.0, 4.4),
}


def percentile_lines() -> list[str]:
    """Log lines of the percentile case, in date order."""
    out = []
    dates = sorted({d for cells in PERCENTILE_CELLS.values() for d in cells})
    for day in dates:
        for tod, cells in sorted(PERCENTILE_CELLS.items()):
            for _ in range(cells.get(day, 0)):
                out.append(f"192.0.2.9,{day},{tod},0.0,42.0,a-1,x.htm")
    return out


# Parsing case: (line, valid, cik).
PARSE_CASES = [
    ("192.0.2.1,2017-06-01,00:00:00,0.0,42.0,a-1,x.htm", True, "42.0"),
    ("192.0.2.1,2017-06-01,00:00:00,0.0,42.0,a-1,x.htm,200,,z", True, "42.0"),
    ("192.0.2.2,2017-06-01,00:00:01,0.0,42", True, "42"),
    ("192.0.2.3,2017-06-01,00:00:02,0.0,,a-2,y.htm", True, ""),
    ("192.0.2.4,2017-06-01,00:00:03,0.0,7.0,a-3,my file.htm", True, "7.0"),
    ('192.0.2.5,2017-06-01,00:00:04,0.0,"7,8",a-4', True, '"7'),
    ("ip,date,time,field3,cik,accession,extension", False, "cik"),
    ("192.0.2.6,2017-06-01,00:00:05", False, None),
    ("192.0.2.7,2017-06-01,25:00:00,0.0,7.0", False, "7.0"),
    ("192.0.2.8,2017-02-30,00:00:06,0.0,7.0", False, "7.0"),
    ("", False, None),
    ("192.0.2.9,20170105,00:00:07,0.0,7.0", False, "7.0"),
    ("192.0.2.9,2017-1-05,00:00:07,0.0,7.0", False, "7.0"),
    ("192.0.2.9,2017-01-05,24:00:00,0.0,7.0", False, "7.0"),
    ("192.0.2.9,2017-01-05,12:60:00,0.0,7.0", False, "7.0"),
    ("192.0.2.9,2017-01-05,,0.0,7.0", False, "7.0"),
    (" 192.0.2.9,2017-01-05,23:59:59,0.0,7.0 ", True, "7.0 "),
]

# Leaderboard case: (cik, visits, rank or None, company label or None).
BOARD_CASES = [
    ("1000.0", 9, 1, "1000"),
    ("9.0", 7, 2, "9"),
    ("80.0", 7, 3, "80"),
    ("700.0", 7, 4, "700"),
    ("42.0", 5, 5, "42"),
    ("42", 5, 6, "42"),
    ("10.05", 4, 7, "105"),
    ("1.0.0", 3, 8, "1.0"),
    ("5.0", 2, 9, "5"),
    ("3.0", 1, 10, "3"),
    ("20.0", 1, None, None),
    ("100.0", 1, None, None),
]

# Stream case: one list of (log_date, tod, cik) per micro-batch.
STREAM_BATCHES = [
    [("2017-06-01", "00:00:01", "10.0"), ("2017-06-01", "00:00:01", "10.0"), ("2017-06-01", "00:00:02", "20.0")],
    [("2017-06-01", "00:00:02", "10.0"), ("2017-06-01", "00:00:11", "20.0"), ("2017-06-01", "00:00:12", "20.0")],
    [("2017-06-01", "00:00:01", "30.0"), ("2017-05-31", "00:00:02", "30.0")],
]


def stream_record(day: str, tod: str, cik: str, partition: int, offset: int) -> dict:
    line = f"192.0.2.1,{day},{tod},0.0,{cik},a-1,x.htm"
    ts = dt.datetime.fromisoformat(f"{day}T{tod}").replace(tzinfo=dt.timezone.utc)
    return {
        "key": b"192.0.2.1",
        "value": line.encode(),
        "topic": "visits",
        "partition": partition,
        "offset": offset,
        "timestamp": ts,
        "timestamp_type": 0,
    }


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def g1_archives() -> dict[str, bytes]:
    """The percentile case as four daily zip archives, each with a log member and an unrelated text file."""
    by_day: dict[str, list[str]] = {}
    for line in percentile_lines():
        by_day.setdefault(line.split(",")[1], []).append(line)
    out = {}
    for day, lines in by_day.items():
        stamp = day.replace("-", "")
        member = ("\n".join(lines) + "\n").encode()
        out[f"2017/Qtr2/log{stamp}.zip"] = make_zip({f"log{stamp}.csv": member, "README.txt": b"not a log\n"})
    return out
