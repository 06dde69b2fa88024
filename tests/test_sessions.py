"""Sessions over bucket boundaries, against a sequential brute force."""

import random

from filmtally import schemas
from filmtally.plans.activity import session_rows, session_starts


def brute_force(rows, gap):
    out = {}
    by_user = {}
    for u, _, _, ts in rows:
        by_user.setdefault(u, set()).add(ts)
    for u, times in by_user.items():
        session, prev = 0, None
        for ts in sorted(times):
            if prev is None or ts - prev > gap:
                session += 1
            out[(u, ts)] = session
            prev = ts
    return out


def test_sessions_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    # Made-up rating times: steps of exactly the gap, one second more, equal
    # times, and one user with far more rows than the others.
    for user in range(1, 6):
        t = rng.randrange(0, 10_000)
        for _ in range(400 if user == 1 else 40):
            t += rng.choice([0, 1, 1799, 1800, 1801, 3600, 7])
            rows.append((user, rng.randrange(1, 50), 3.0, t))
    df = spark.createDataFrame(rows, schemas.RATINGS)
    got = {(r.user_id, r.ts): r.session_no for r in session_rows(session_starts(df, 1800)).collect()}
    assert got == brute_force(rows, 1800)
