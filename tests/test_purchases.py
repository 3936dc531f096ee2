from collections import Counter, defaultdict

import pytest

from keelson.plans import purchases
from tests.helpers import duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_equals_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert spark_rows(purchases.cohort_retention(spark, root)) == duck_rows(root, purchases.COHORT_RETENTION_SQL)


def plain_matches(rows):
    """Every return looks through all purchases before it, unit by unit."""
    entries = defaultdict(Counter)
    for who, what, invoice, at, quantity in rows:
        if None not in (who, what, invoice, at, quantity):
            back = invoice.startswith("C")
            entries[who, what][at, invoice, back] += max(-quantity if back else quantity, 0)
    found = Counter()
    for (who, what), own in entries.items():
        left = {(at, invoice): n for (at, invoice, back), n in own.items() if not back}
        for (at, invoice, back), n in sorted(own.items()):
            while back and n:
                sale = max((s for s in left if s[0] <= at and left[s]), default=None)
                taken = min(n, left[sale]) if sale else n
                n -= taken
                if sale:
                    left[sale] -= taken
                sold_at, sold = sale or (None, None)
                found[who, what, invoice, at, sold, sold_at, taken] += 1
    return found
