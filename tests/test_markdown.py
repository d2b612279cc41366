"""Article parsing, chunking and the chunk index on small made-up articles."""

from __future__ import annotations

import pytest


ARTICLE = """Intro before any heading
#NoBlank is not a title
# VPN drops / often  
## Category
Network

## Symptoms

Disconnects hourly.
### Seen on
Laptops
##Likely Causes
stays in the body
## Likely Causes   
Old client.
## Symptoms
a second section of this name is ignored
## symptoms
so is one in lower case
"""


def test_ticket_constraints_fail_loudly(spark):
    import datetime as dt

    from triagekit.operators.tickets import enforce_constraints
    from triagekit.schemas import TICKETS

    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    good = ("1", "s", "Low", None, "Network", None, None, "Production", now, None, False)
    bad = ("2", "s", "urgent", None, "Network", None, None, "Production", now, None, False)
    assert enforce_constraints(spark.createDataFrame([good], TICKETS)).count() == 1
    with pytest.raises(Exception):
        enforce_constraints(spark.createDataFrame([good, bad], TICKETS)).collect()
