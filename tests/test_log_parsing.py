"""The viewing-log parser against a plain Python parser on generated lines."""

from __future__ import annotations

import random
import re
from urllib.parse import quote_plus, unquote_plus

from kestrel.plans import audience


def _attr(text: str, name: str) -> str:
    m = re.search(rf'(?i)\s{name}="([^"]*)"', text)
    return m.group(1) if m else ""


def _secs(clock: str):
    if not re.fullmatch(r"[0-9]+:[0-9]+:[0-9]+", clock):
        return None
    h, m, s = (int(x) for x in clock.split(":"))
    return h * 3600 + m * 60 + s


def reference_parse(line: str) -> list[tuple]:
    """Element-by-element parse of one line, stopping at the first bad element."""
    wic = re.search(r"(?i)<wic\s[^>]*", line)
    wic = wic.group(0) if wic else ""
    box, day = _attr(wic, "stbnum"), _attr(wic, "date")
    if not box or not day:
        return []
    out = []
    for el in re.findall(r"(?i)<a\s[^>]*>?", line):
        e, s, sn, p = (_attr(el, n) for n in ("e", "s", "sn", "p"))
        start, end = _secs(s), _secs(e)
        if not el.endswith(">") or "" in (e, s, sn, p) or start is None or end is None:
            break
        channel = sn.replace("&lt;", "<").replace("&gt;", ">").replace("&quot;", '"') \
            .replace("&apos;", "'").replace("&amp;", "&")
        program = unquote_plus(p).split("(", 1)[0]
        duration = end - start + (86_400 if end < start else 0)
        out.append((box, day, channel, program, start, end, duration))
    return out


TITLES = ["Sun Rise", "晨事", "Late (Night)", "A+B", "x"]
CHANNELS = ["News &amp; Views", "Kids-1", "星河 TV", "A &lt;1&gt;"]


def _clock(rnd: random.Random) -> str:
    kind = rnd.random()
    if kind < 0.05:
        return f"{rnd.randint(0, 23):02d}:{rnd.randint(0, 59):02d}"
    if kind < 0.08:
        return f"24:{rnd.randint(0, 99):02d}:{rnd.randint(0, 99):02d}"
    return f"{rnd.randint(0, 23):02d}:{rnd.randint(0, 59):02d}:{rnd.randint(0, 59):02d}"


def _element(rnd: random.Random) -> str:
    names = ["e", "s", "sn", "p"]
    if rnd.random() < 0.1:
        names = [n.upper() for n in names]
    title = rnd.choice(TITLES) + (f"({rnd.randint(1, 60)})" if rnd.random() < 0.5 else "")
    values = [_clock(rnd), _clock(rnd), rnd.choice(CHANNELS), quote_plus(title)]
    if rnd.random() < 0.05:
        values[rnd.randrange(4)] = ""
    parts = [f'{n}="{v}"' for n, v in zip(names, values) if rnd.random() > 0.03]
    tag = "A" if rnd.random() > 0.1 else "a"
    return f"<{tag} " + " ".join(parts) + ' gid="0" />'


def generate_lines(n: int, seed: int) -> list[str]:
    """Made-up viewing log lines for the test, with the defects real deliveries show."""
    rnd = random.Random(seed)
    lines = []
    for i in range(n):
        box = f'stbNum="{rnd.randint(1, 30):04d}"' if rnd.random() > 0.05 else ""
        date = f'date="2024-03-{rnd.randint(1, 9):02d}"' if rnd.random() > 0.05 else ""
        wic = "WIC" if rnd.random() > 0.1 else "wic"
        body = "".join(_element(rnd) for _ in range(rnd.randint(0, 8)))
        line = f'<StbLog><{wic} card="K{i}" {box} {date} fw="2.0">{body}</{wic}></StbLog>'
        if rnd.random() < 0.1:
            line = line[: rnd.randint(1, len(line))]
        lines.append(line)
    return lines + lines[:20]


def test_parser_matches_reference(spark):
    lines = generate_lines(600, 11)
    got = sorted(tuple(r) for r in audience.parse_viewing_logs(
        spark.createDataFrame([(x,) for x in lines], "line string")).collect())
    want = sorted(v for line in set(lines) for v in reference_parse(line))
    assert got == want
    assert len(want) > 500


def test_distinct_counts_ignore_repeated_lines(spark):
    lines = generate_lines(300, 12)
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    once = audience.audience(audience.parse_viewing_logs(df), "channel")
    repeated = audience.audience(audience.parse_viewing_logs(df, distinct=False), "channel")
    assert sorted(once.collect()) == sorted(repeated.collect())
