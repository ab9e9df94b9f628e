"""The percent expression equals exact fraction arithmetic with the project's zero rules."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from driftcheck.functions.change import exact_percent_change

TABLE = [
    ("0", "0", "0.00"),
    (None, None, "0.00"),
    ("0", "50", "100.00"),
    ("50", "0", "100.00"),
    ("50", None, "100.00"),
    ("-50", "0", None),
    ("0", "-50", "-100.00"),
    ("-50", "-100", "-50.00"),
    ("50", "-100", "-150.00"),
    ("-50", "100", "-150.00"),
    ("4", "3", "33.33"),
    ("200.01", "200.00", "0.01"),
    ("199.99", "200.00", "-0.01"),
    ("1100049.96", "1000000.00", "10.00"),
    ("110004999.99", "100000000.00", "10.00"),
]


def expected(c, p):
    c = Decimal(c or 0)
    p = Decimal(p or 0)
    if c == 0 and p == 0:
        return Decimal("0.00")
    if (c == 0 and p > 0) or (p == 0 and c > 0):
        return Decimal("100.00")
    if p == 0:
        return None
    exact = Fraction(c - p) / Fraction(p) * 100
    hundredths = (abs(exact) * 100 + Fraction(1, 2)).__floor__()
    value = Decimal(hundredths) / 100
    return (value if exact >= 0 else -value).quantize(Decimal("0.01"))


def _run(spark, pairs):
    df = spark.createDataFrame(pairs, "c string, p string").selectExpr(
        "CAST(c AS DECIMAL(28,2)) AS c", "CAST(p AS DECIMAL(28,2)) AS p"
    )
    return [r[0] for r in df.select(exact_percent_change("c", "p")).collect()]


def test_fixed_table(spark):
    got = _run(spark, [(c, p) for c, p, _ in TABLE])
    assert got == [None if e is None else Decimal(e) for _, _, e in TABLE]


cents = st.integers(min_value=-(10**14), max_value=10**14)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=60))
def test_random_pairs_match_fractions(spark, pairs):
    texts = [(str(Decimal(c) / 100), str(Decimal(p) / 100)) for c, p in pairs]
    # Ties: previous 200 and a change of half a hundredth of a percent.
    texts += [("200.01", "200.00"), ("-200.01", "-200.00"), ("100.005", "100.00")]
    got = _run(spark, texts)
    for (c, p), g in zip(texts, got):
        c2 = str(Decimal(c).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert g == expected(c2, p), (c, p)
