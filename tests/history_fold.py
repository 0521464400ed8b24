"""A plain-Python fold of the passenger change extracts, used as the expected history.

It walks the extracts one passenger at a time, exactly as the rules read, with
no Spark involved.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd

TRACKED = ("home_airport_code", "frequent_flyer_tier")


def _v(x):
    return None if x is None or (isinstance(x, float) and pd.isna(x)) or x is pd.NA else x


def fold(passengers: pd.DataFrame, updates: pd.DataFrame, initial=dt.date(2024, 1, 1)):
    rows = []
    current = {}
    for i, r in enumerate(passengers.sort_values("passenger_id").itertuples(index=False), start=1):
        rows.append(dict(passenger_sk=i, passenger_id=int(r.passenger_id), passenger_name=r.passenger_name,
                         home_airport_code=r.home_airport_code, frequent_flyer_tier=r.frequent_flyer_tier,
                         signup_date=r.signup_date, is_current=True, effective_from=initial, effective_to=None))
        current[int(r.passenger_id)] = len(rows) - 1
    summary = []
    for d in sorted(updates["feed_date"].dropna().unique()):
        feed = (updates[updates["feed_date"] == d][["passenger_id", "passenger_name", *TRACKED]]
                .drop_duplicates().sort_values("passenger_id"))
        next_sk = max(r["passenger_sk"] for r in rows) + 1
        new, changed, counts = [], [], dict(new_member=0, changed=0, unchanged=0, quarantined=0)
        for r in feed.itertuples(index=False):
            pid = int(r.passenger_id)
            a, t = _v(r.home_airport_code), _v(r.frequent_flyer_tier)
            has_null = a is None or t is None
            cur = current.get(pid)
            if cur is None:
                kind = "quarantined" if has_null else "new_member"
            else:
                c = rows[cur]
                differs = (a is not None and a != c["home_airport_code"]) or \
                          (t is not None and t != c["frequent_flyer_tier"])
                kind = ("quarantined" if has_null else "changed") if differs else "unchanged"
            counts[kind] += 1
            if kind == "new_member":
                new.append((pid, r.passenger_name, a, t))
            elif kind == "changed":
                changed.append((pid, r.passenger_name, a, t))
        for pid, name, a, t in new:
            rows.append(dict(passenger_sk=next_sk, passenger_id=pid, passenger_name=name, home_airport_code=a,
                             frequent_flyer_tier=t, signup_date=d, is_current=True, effective_from=d,
                             effective_to=None))
            current[pid] = len(rows) - 1
            next_sk += 1
        for pid, name, a, t in changed:
            old = rows[current[pid]]
            old["is_current"], old["effective_to"] = False, d
            rows.append(dict(passenger_sk=next_sk, passenger_id=pid, passenger_name=name, home_airport_code=a,
                             frequent_flyer_tier=t, signup_date=old["signup_date"], is_current=True,
                             effective_from=d, effective_to=None))
            current[pid] = len(rows) - 1
            next_sk += 1
        summary.append(dict(feed_date=d, feed_rows=len(feed), new_members=counts["new_member"],
                            changed=counts["changed"], unchanged=counts["unchanged"],
                            quarantined=counts["quarantined"]))
    return pd.DataFrame(rows), pd.DataFrame(summary)
