"""Statement text and fragment parsing on hand-built documents (made up for the test)."""

import datetime as dt
import random
import re
from decimal import Decimal as D


from folioflow.operators import extract as E
from folioflow.sources.tables import SCHEMAS, read_table

TEXT = ("Account statement\nKZV 1,200 35,450.10 30,000\nqrb 5 10 10\nTOTAL 12 13.5 14\n"
        "MXL\t7\t700.5\t650 extra\nÉABC 1 2 3\nAB_C 1 2 3\nZZZZZZ 1 2 3\nHNP 1 , 3\nX 1.2.3 4 5")


def _python_matches(text):
    ws = r"[\s  -   　 \u0085  ]+"
    num = r"([0-9,]+(?:\.[0-9]+)?)"
    pat = re.compile(r"(?<![A-Za-z0-9_])([A-Z]{1,5})(?![A-Za-z0-9_])" + ws + num + ws + num + ws + num)
    out = []
    for m in pat.finditer(text):
        vals = []
        for g in m.groups()[1:]:
            g = g.replace(",", "")
            vals.append(float(g) if g else None)
        out.append((m.group(1), *vals))
    return out


def test_statement_matches(spark):
    st = spark.createDataFrame([(1, 9, dt.date(2024, 1, 31), TEXT)], SCHEMAS["statements"])
    got = [(r["ticker"], r["shares"], r["market_value"], r["cost_basis"])
           for r in E.extract_statement_holdings(st).orderBy("match_no").collect()]
    assert got == _python_matches(TEXT)
    assert ("KZV", 1200.0, 35450.1, 30000.0) in got and ("TOTAL", 12.0, 13.5, 14.0) in got
    assert ("HNP", 1.0, None, 3.0) in got
    # a non-ASCII letter is not a word character, so ABC after it stands as a word
    assert ("ABC", 1.0, 2.0, 3.0) in got
    assert not any(t in ("QRB", "qrb", "ZZZZZ", "AB", "C") for t, *_ in got)


def test_statement_matches_real_documents(spark, small):
    st = read_table(spark, small, "statements")
    want = sorted((int(r.doc_id), i + 1, m) for r in st.toPandas().itertuples()
                  for i, m in enumerate(_python_matches(r.text)))
    got = sorted((r["doc_id"], r["match_no"], (r["ticker"], r["shares"], r["market_value"], r["cost_basis"]))
                 for r in E.extract_statement_holdings(st).collect())
    assert got == want


FRAGS = [  # doc, seq, str, x, y, height, width
    (1, 1, "KZV", 10.0, 700.0, 12.0, 20.0),
    (1, 2, " 100 ", 60.0, 701.0, 12.0, 20.0),
    (1, 3, "$1,500.00", 110.0, 700.4, None, 20.0),
    (1, 4, "1,400", 160.0, 699.8, 0.0, 20.0),
    (1, 5, "Total", 10.0, 686.0, 12.0, 20.0),   # next line (gap 14 > 9.6)
    (1, 6, "  ", 60.0, 686.0, 12.0, 20.0),
    (1, 7, "QRB", 10.0, 672.0, 12.0, 20.0),
    (1, 8, "7", 60.0, 672.0, 12.0, 20.0),
    (1, 9, "abc", 110.0, 672.0, 12.0, 20.0),
    (1, 10, "70", 160.0, 672.0, 12.0, 20.0),
    (1, 11, "0", 210.0, 672.0, 12.0, 20.0),
    (2, 1, "MXL", 10.0, 500.0, 10.0, 20.0),
    (2, 2, "5", 60.0, 500.0, 10.0, 20.0),
]


def test_fragment_rows(spark):
    fr = spark.createDataFrame(FRAGS, SCHEMAS["text_fragments"])
    seg = {(r["doc_id"], r["row_no"]): (r["first_seq"], r["fragments"], r["row_text"])
           for r in E.segment_fragment_rows(fr).collect()}
    assert seg == {(1, 1): (1, 4, "KZV 100 $1,500.00 1,400"), (1, 2): (5, 2, "Total"),
                   (1, 3): (7, 5, "QRB 7 abc 70 0"), (2, 1): (1, 2, "MXL 5")}
    parsed = {(r["doc_id"], r["row_no"]): (r["ticker"], r["shares"], r["market_value"], r["cost_basis"])
              for r in E.parse_fragment_holdings(fr).collect()}
    assert parsed == {(1, 1): ("KZV", 100.0, 1500.0, 1400.0), (1, 3): ("QRB", 7.0, 70.0, 70.0)}
    lines = {(r["doc_id"], r["line_no"]): (r["y_key"], r["fragments"], r["row_text"])
             for r in E.cluster_fragment_rows(fr).collect()}
    assert lines[(1, 1)] == (700.0, 4, "KZV 100 $1,500.00 1,400")
    assert lines[(1, 2)] == (685.0, 2, "Total ")
    assert lines[(2, 1)] == (500.0, 2, "MXL 5")


def test_cluster_rows_real_fragments(spark, small):
    fr = read_table(spark, small, "text_fragments").toPandas()
    fr["y_key"] = ((fr.y / 5 + 0.5) // 1) * 5
    want = {}
    for doc, g in fr.groupby("doc_id"):
        keys = sorted(g.y_key.unique(), reverse=True)
        for i, k in enumerate(keys):
            part = g[g.y_key == k].sort_values(["x", "seq"])
            want[(doc, i + 1)] = (k, len(part), " ".join(s.strip() for s in part.str))
    got = {(r["doc_id"], r["line_no"]): (r["y_key"], r["fragments"], r["row_text"])
           for r in E.cluster_fragment_rows(read_table(spark, small, "text_fragments")).collect()}
    assert got == want


def test_reconciliation_statuses(spark):
    d = dt.date(2024, 1, 31)
    text = "KZV 10 1 1\nQRB 5 1 1\nMXL 3 1 1"
    st = spark.createDataFrame([(1, 9, d, text)], SCHEMAS["statements"])
    ledger = spark.createDataFrame([
        (1, 9, dt.date(2024, 1, 2), "KZV", "Buy", D(10), D(1), D(-10)),
        (2, 9, dt.date(2024, 1, 3), "QRB", "Buy", D(2), D(1), D(-2)),
        (3, 9, dt.date(2024, 1, 4), "TDW", "Buy", D(4), D(1), D(-4)),
        (4, 9, dt.date(2024, 2, 4), "MXL", "Buy", D(3), D(1), D(-3)),   # after the statement date
        (5, 8, dt.date(2024, 1, 4), "KZV", "Buy", D(4), D(1), D(-4)),   # another account
    ], "id long, acct_num long, transaction_date date, ticker string, transaction_type string, "
       "shares decimal(18,3), price decimal(18,2), amount decimal(18,2)")
    got = {r["ticker"]: (r["statement_shares"], float(r["ledger_shares"]), r["status"])
           for r in E.statement_reconciliation(st, ledger).collect()}
    assert got == {"KZV": (10.0, 10.0, "match"), "QRB": (5.0, 2.0, "mismatch"),
                   "MXL": (3.0, 0.0, "statement_only"), "TDW": (0.0, 4.0, "ledger_only")}


def test_misread_tickers(spark):
    """The statements are made up for the test."""
    day = lambda d: dt.date(2024, 1, d)
    statements = spark.createDataFrame([
        (1, 10, day(5), "kzv 1,000 2.5 3\nKZV 1 2 3\nTOTAL 1 2 3\nK2V 4 5 6 12345 1 2 3 qrb 7 8 9"),
        (2, 10, day(5), "ABX 1 2 3"),       # two known tickers are one letter away, one of them is held
        (3, 10, day(20), "ABX 1 2 3"),      # sold by then
        (4, 11, day(5), "BA 1 2 3 KZVV 1 2 3 KV , 2 3")], "doc_id long, acct_num long, statement_date date, text string")
    prices = spark.createDataFrame([(t,) for t in ("KZV", "QRB", "ABC", "ABD", "AB", "KZV")], "ticker string")
    intervals = spark.createDataFrame([(10, "ABC", day(1), day(9), 5), (10, "ABC", day(9), None, 0), (10, "ABD", day(8), None, 5)],
                                      "acct_num long, ticker string, from_date date, to_date date, shares int")
    got = {(r[0], r[1]): tuple(r[2:]) for r in E.correct_statement_tickers(statements, prices, intervals).collect()}
    assert got == {
        (1, 1): (10, "kzv", 1000.0, ["KZV"], "KZV"), (1, 4): (10, "K2V", 4.0, ["KZV"], "KZV"),
        (1, 5): (10, "qrb", 7.0, ["QRB"], "QRB"), (2, 1): (10, "ABX", 1.0, ["AB", "ABC", "ABD"], "ABC"),
        (3, 1): (10, "ABX", 1.0, ["AB", "ABC", "ABD"], "ABD"), (4, 2): (11, "KZVV", 1.0, ["KZV"], "KZV"),
        (4, 3): (11, "KV", None, ["KZV"], "KZV")}


def test_similar_tickers_misses_none(spark):
    draw = random.Random(2)
    words = {"".join(draw.choice("AB1") for _ in range(draw.randrange(1, 6))) for _ in range(300)}
    tickers = {"".join(draw.choice("AB1") for _ in range(draw.randrange(1, 6))) for _ in range(120)}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        i = next((i for i, x in enumerate(a) if x != b[i]), len(a))
        return a[i + (len(a) == len(b)):] == b[i + 1:]

    want = {w: sorted(t for t in tickers if near(w, t)) for w in words}
    got = E.similar_tickers(*(spark.createDataFrame([(x,) for x in xs], "x string") for xs in (words, tickers)))
    assert {r[0]: r[1] for r in got.collect()} == {w: t for w, t in want.items() if t}
