"""Fill-in-the-middle examples, main texts of pages, and distances between sources."""

import hashlib
import re

import duckdb
import pytest
from menagerie.llm import fill_in_middle, main_text, queries, source_divergence
from menagerie.llm.reference_sql import SOURCE_DIVERGENCE_SQL
from pyspark.sql import functions as F

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
digest = lambda text: hashlib.sha256(text.encode()).hexdigest()


def middle_example(doc_id, text, unit=TOKEN.findall):
    """n, form, both lengths and output, cut on a list of the text's units."""
    text = text or ""
    units = unit(text)
    drawn = digest(f"42:{'' if doc_id is None else doc_id}")
    a, b, c, d = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    if not text or c % 100 >= 50 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if d % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(units), form, len(p), len(m), output


ODD_TEXTS = [None, "", " ", "\n\t ", "a", " a", "a ", "é", "日本 語の\x0b𝄞 text ", "has <S> in it", "<<P", "S> <", " x y", "no\x00zero \x1c\x85", "ends é", "é  ß\r\n𝄞" * 50]


@pytest.mark.parametrize("unit, split", [("word", TOKEN.findall), ("char", list)])
def test_middles_equal_cuts_on_strings(spark, monkeypatch, unit, split):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", 40)
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS * 8)] + [(None, "no id here"), (3, "same id"), (3, "same id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, form string").coalesce(2)
    found = fill_in_middle.move_middles(docs, unit=unit).withColumn("back", fill_in_middle.restored_text(F.col("output"), F.col("form")))
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in found.collect()), key=repr)
    assert got == sorted(((i, *middle_example(i, t, split), t or "") for i, t in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "spm", "psm"}


def test_middle_digests_of_all_documents(spark, data_dir):
    docs = duckdb.sql(f"SELECT doc_id, text FROM '{data_dir}/sf0.01/documents.parquet'").fetchall()
    expected = [(i, *e[:4], digest(e[4]), digest(t)) for i, t in docs for e in [middle_example(i, t)]]
    assert sorted(map(tuple, queries.middle_examples(spark, f"{data_dir}/sf0.01").collect())) == sorted(expected)


def test_divergence_equals_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    got = sorted(map(tuple, queries.source_divergence_audit(spark, folder).collect()))
    assert got == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    assert {r[2] for r in got} == {"pair", "term"}


def test_divergence_of_odd_rows(spark):
    # Made-up texts: one language has a vocabulary, one has none, and names may be NULL.
    rows = [("Alpha beta, ÄRA 1", "en", f"s{i % 3}") for i in range(40)] + [("beta beta", "en", None)] * 3 + [(None, "en", "void"), ("lone", None, "s0"), ("lone", "", "s1")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    got = sorted(map(tuple, source_divergence.audit_sources(docs).collect()))
    assert got == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    assert ("", "s0", "pair", "s1", 0, 1) in got
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0


LONG = "A made-up sentence that is long enough to look like the text of an article. " * 3
PAGES = {
    # Named parts around an article without semantic tags.
    f'<div id="top"><a href=1>Home</a></div><div class=body><h2>Title</h2><p>{LONG}<p>{LONG}<p>Short.</div><div id="comments"><p>{LONG * 9}</div><div>Imprint</div>': ["Title", LONG, LONG, "Short."],
    # No names at all: only links and lengths tell the parts apart.
    f"<div><a>one link</a> <a>and more</a></div><div><p>{LONG}</p><p>{LONG}</p></div><div><a>about</a></div>": [LONG, LONG],
    f"<main><section><p>{LONG}</section><section><p>{LONG}<p>b</section><form>Name <input></form></main><aside>{LONG * 5}</aside>": [LONG, LONG, "b"],
    f'<div class="cookie-notice">{LONG}</div><article class="post comments-open"><header><h1>T</h1></header><p>x<br>y &amp;&nbsp;z\n <b>bold</b>!</article><!-- open <p>no': ["T", "x y & z bold!"],
    "<ul><li>one<li>two</ul><script>'<p>no'</script><style>p{}": ["one", "two"],
    "plain text, 1 < 2": ["plain text, 1 < 2"],
    "<p>cut off <b cla": ["cut off"],
    "<nav>only a menu</nav>": [],
    "": [],
}


def test_main_texts(spark):
    rows = [(i, page, "old") for i, page in enumerate([*PAGES, None])]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, TEXT string")).collect()
    assert {r.page_id: r.text.split("\n") if r.text else [] for r in found} == {i: [t.strip() for t in texts] for i, texts in enumerate([*PAGES.values(), []])}


def test_articles_of_all_pages(spark, data_dir):
    """The pages' articles, cut out with patterns that fit only their fixed layout."""
    folder = f"{data_dir}/sf0.01"
    for row in queries.page_texts(spark, folder).join(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html"), "page_id").collect():
        article = re.sub("<b>|<br>", "", re.search("<article>(.*?)(</article>|$)", row.html, re.S)[1])
        blocks = [" ".join(main_text.html.unescape(b).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(row.text)


def test_deep_and_broken_markup_takes_linear_time():
    for piece in ("<div>", "<li><div>", '<a href="', "<a b='", "<", "<script>", "<!--", "</p><p>"):
        assert main_text.main_text(piece * 50_000) is not None
