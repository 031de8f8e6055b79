"""Word statistics over book text.

Tokens are the parts of a line between single spaces, with empty parts
dropped; case, punctuation, tabs and accents stay part of a token.
Counting uses grouped aggregation with map-side combining, so a very
frequent word costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from corvid.functions.text import space_tokens, whitespace_tokens
from corvid.operators.ranking import top_k
from corvid.operators.sets import group_expander
from corvid.session import new_work_dir
from corvid.sources.readers import read_text
from corvid.sources.sinks import write_text
from corvid.sources.tables import read_table


def book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_lines")


def tokens(lines: DataFrame) -> DataFrame:
    """One row per non-empty token, in a ``word`` column."""
    return lines.select(F.explode(space_tokens("value")).alias("word")).where(F.col("word") != "")


def word_counts(lines: DataFrame) -> DataFrame:
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_order() -> list:
    return [F.col("count").desc(), F.col("word").asc()]


def export_word_counts(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write 'word count' lines in count order (ties by word) and return the
    counts read back from the text, in the same order.

    Tokens never contain a space, so the last space of a line separates the
    word from its count.
    """
    counts = word_counts(lines).orderBy(*count_order())
    write_text(counts.select(F.format_string("%s %d", "word", "count").alias("value")), out_dir)
    back = read_text(spark, out_dir)
    count_text = F.substring_index("value", " ", -1)
    word = F.expr("substring(value, 1, length(value) - length(substring_index(value, ' ', -1)) - 1)")
    return back.select(word.alias("word"), count_text.cast("bigint").alias("count")).orderBy(*count_order())


def word_count_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_word_counts(spark, book_lines(spark, tables_dir), new_work_dir(spark, "word_count"))


def book_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of a book with its count there, the books that hold it and its weight.

    The weight is count * ln((n + 1) / (books + 1)) with n books in the table,
    so words of every book weigh nothing.
    """
    lines = book_lines(spark, tables_dir)
    words = lines.select("book_id", F.explode(space_tokens("value")).alias("word")).where(F.col("word") != "")
    counts = words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("count"))
    books = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    n = lines.agg(F.count_distinct("book_id")).scalar()
    weight = F.col("count") * F.ln((n + 1) / (F.col("books") + 1))
    return counts.join(books, "word").select("book_id", "word", "count", "books", weight.alias("weight"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_k(word_counts(book_lines(spark, tables_dir)), count_order(), k, "rank")


def line_word_counters(spark: SparkSession, tables_dir: str, word: str = "to") -> DataFrame:
    """Lines, lines holding ``word`` as a token, and its occurrences, in one pass."""
    lines = book_lines(spark, tables_dir)
    hits = F.size(F.filter(space_tokens("value"), lambda t: t == word))
    return lines.select(hits.alias("n")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n") > 0).alias("lines_with_word"),
        F.coalesce(F.sum(F.col("n").cast("bigint")), F.lit(0)).alias("occurrences"),
    )


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = book_lines(spark, tables_dir)
    return lines.select(
        "line_id", space_tokens("value").alias("space_tokens"), whitespace_tokens("value").alias("word_tokens")
    )


# ---------------------------------------------------------------------------


def paragraph_step(state: dict | None, line: Row | None) -> tuple[dict, list[tuple]]:
    """Collects the lines of a paragraph; a blank line, or the end of the book, puts it out."""
    state = state or {"paragraphs": 0, "lines": []}
    lines = state["lines"]
    if line is not None and (line.value or "").strip(" \t"):
        lines.append(line)
        return state, []
    if not lines:
        return state, []
    number = state["paragraphs"] + 1
    text = "\n".join(row.value for row in lines)
    return {"paragraphs": number, "lines": []}, [(lines[0].book_id, number, lines[0].line_id, len(lines), text)]


def book_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each book put together into paragraphs, by a table function that SQL calls.

    One row per run of lines that aren't blank: book_id, its number in the book,
    first_line_id, lines and text.
    """
    columns = "book_id int, paragraph int, first_line_id bigint, lines int, text string"
    spark.udtf.register("paragraphs", group_expander(paragraph_step, columns))
    return spark.sql(
        "SELECT * FROM paragraphs(TABLE(SELECT * FROM {lines}) PARTITION BY book_id ORDER BY (line_no, line_id))",
        lines=book_lines(spark, tables_dir),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).

BOOK_TOKENS_SQL = """
SELECT word FROM (SELECT unnest(string_split(value, ' ')) AS word FROM book_lines) t WHERE word <> ''
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({BOOK_TOKENS_SQL}) t GROUP BY word"

TOP_WORDS_SQL = f"""
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
FROM ({WORD_COUNT_SQL}) c ORDER BY count DESC, word LIMIT 10
"""

LINE_WORD_COUNTERS_SQL = """
SELECT count(*) AS lines, count(*) FILTER (WHERE n > 0) AS lines_with_word, CAST(coalesce(sum(n), 0) AS BIGINT) AS occurrences
FROM (SELECT len(list_filter(string_split(value, ' '), lambda t: t = 'to')) AS n FROM book_lines) x
"""

SPLIT_TOKENS_SQL = r"""
SELECT line_id, string_split(value, ' ') AS space_tokens, regexp_extract_all(value, '\S+') AS word_tokens
FROM book_lines
"""

BOOK_WORD_WEIGHTS_SQL = """
WITH words AS (SELECT book_id, unnest(string_split(value, ' ')) AS word FROM book_lines),
c AS (SELECT book_id, word, count(*) AS count FROM words WHERE word <> '' GROUP BY book_id, word),
b AS (SELECT word, count(*) AS books FROM c GROUP BY word)
SELECT book_id, word, count, books,
       count * ln(((SELECT count(DISTINCT book_id) FROM book_lines) + 1) / (books + 1)) AS weight
FROM c JOIN b USING (word)
"""

BOOK_PARAGRAPHS_SQL = r"""
WITH l AS (SELECT *, regexp_full_match(value, '[ \t]*') AS blank FROM book_lines),
     g AS (SELECT *, count(*) FILTER (blank) OVER (PARTITION BY book_id ORDER BY line_no, line_id) AS run FROM l)
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY run) AS INTEGER) AS paragraph,
       arg_min(line_id, (line_no, line_id)) AS first_line_id, CAST(count(*) AS INTEGER) AS lines,
       string_agg(value, chr(10) ORDER BY line_no, line_id) AS text
FROM g WHERE NOT blank GROUP BY book_id, run
"""
