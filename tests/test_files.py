"""Tests for sources and sinks: every file format must round-trip without data loss."""

import csv
import itertools
import tarfile
import zipfile

import pytest
from pyspark.sql.functions import col, format_string, when

from corpusmill.core.rows import create_local_dataframe
from corpusmill.sources import delimited, lines, model_files, shards
from corpusmill.sources.task_files import create_file
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(("header", "separator"), [(True, ","), (False, "\t")])
def test_csv_round_trips_special_characters(spark, tmp_path, header, separator):
    alphabet = 'a"\\\n\r \t,\0#'
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    schema = "first string, id int, last string"
    path = tmp_path / "table"
    delimited.write_csv(
        create_local_dataframe(spark, rows, schema), str(path), header, separator
    )

    assert_same_rows(
        collect_sorted_rows(
            delimited.read_csv(spark, str(path), schema, header, separator)
        ),
        rows,
    )
    parsed_rows = []
    for part_file in path.glob("part-*"):
        with part_file.open(newline="") as stream:
            records = list(csv.reader(stream, delimiter=separator))[
                1 if header else 0 :
            ]
        parsed_rows += [(first, int(row_id), last) for first, row_id, last in records]
    assert_same_rows(parsed_rows, rows)


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("text,title\nx,y\n")
    with pytest.raises(Exception, match="header does not conform"):
        delimited.read_csv(spark, str(tmp_path), "title string, text string").collect()


def test_read_csv_infers_schema_and_handles_crlf(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'n,ok,text\r\n1,true,x\r\n2,false,"y\nz"\r\n')
    df = delimited.read_csv(spark, str(tmp_path), None)
    assert df.dtypes == [("n", "int"), ("ok", "boolean"), ("text", "string")]
    assert collect_sorted_rows(df) == [(1, True, "x"), (2, False, "y\nz")]


def test_line_numbers_do_not_depend_on_input_splits(spark, tmp_path, configure):
    lines_by_file = {
        name: [f"{name} {i}\u2028\r" * (i % 7) for i in range(300)]
        for name in ("a.txt", "b c+.txt")
    }
    for name, texts in lines_by_file.items():
        (tmp_path / name).write_bytes("".join(f"{text}\n" for text in texts).encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    expected = [
        (name, i, text)
        for name, texts in lines_by_file.items()
        for i, text in enumerate(texts)
    ]
    assert_same_rows(
        collect_sorted_rows(lines.read_lines(spark, str(tmp_path))), expected
    )
    expected_across_files = [
        (name, i, text) for i, (name, _, text) in enumerate(expected)
    ]
    assert_same_rows(
        collect_sorted_rows(lines.read_lines(spark, str(tmp_path), across_files=True)),
        expected_across_files,
    )


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_file_is_written_in_order_by_multiple_tasks(spark, tmp_path):
    documents_df = spark.range(999, -1, -1).withColumn(
        "text", format_string("line\n%d", "id")
    )
    output_path = tmp_path / "files"
    lines.write_named_files(
        documents_df,
        str(output_path),
        when(col("id") < 10, "small").otherwise("large"),
        "id",
    )
    assert sorted(path.name for path in output_path.iterdir()) == ["large", "small"]
    assert (output_path / "large").read_text() == "".join(
        f"line {i}\n" for i in range(10, 1000)
    )


def test_leading_byte_order_mark_is_preserved(spark, tmp_path):
    rows = [
        (0, "\N{ZERO WIDTH NO-BREAK SPACE}first"),
        (1, "\N{ZERO WIDTH NO-BREAK SPACE}second"),
    ]
    lines.write_file(
        create_local_dataframe(spark, rows, "id int, text string"),
        str(tmp_path / "marked.txt"),
        "id",
    )
    assert (
        collect_sorted_rows(
            lines.read_lines(spark, str(tmp_path)).select("line", "text")
        )
        == rows
    )


def test_create_file_is_atomic_and_keeps_first_successful_write(tmp_path):
    target_path = tmp_path / "file"
    with pytest.raises(ConnectionError), create_file(f"file:{target_path}") as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not target_path.exists()
    for content in (b"first", b"second"):
        with create_file(f"file:{target_path}") as stream:
            stream.write(content)
    assert target_path.read_bytes() == b"first"


def test_vocabulary_file_line_numbers_match_term_ids(spark, tmp_path):
    vocab_df = create_local_dataframe(
        spark, [("zèbre", 2), ("ant", 0), ("bee", 1)], "term string, term_id int"
    )
    path = tmp_path / "my terms.txt"
    model_files.write_vocabulary(vocab_df, str(path))
    assert path.read_text(encoding="utf-8") == "ant\nbee\nzèbre\n"
    assert collect_sorted_rows(
        model_files.read_vocabulary(spark, str(path))
    ) == collect_sorted_rows(vocab_df)
    with pytest.raises(FileExistsError):
        model_files.write_vocabulary(vocab_df, str(path))


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("cat 1 2\n", "does not start with"),
        ("2 2\ncat 1 2\ndog 1\n", "line 3"),
        ("1 2\ncat 1 x\n", "line 2"),
        ("3 2\ncat 1 2\n", "announces 3"),
    ],
)
def test_read_word_vectors_rejects_malformed_files(spark, tmp_path, content, problem):
    (tmp_path / "vectors.txt").write_text(content)
    with pytest.raises(ValueError, match=problem):
        model_files.read_word_vectors(spark, str(tmp_path / "vectors.txt"))


@pytest.mark.parametrize(
    ("n_train", "expected"), [(3, [7, 7, 7]), (10, [0, 1, 2, 3, 4, 5, 6, 7, 7, 7])]
)
def test_last_shard_holds_remainder_and_is_independently_readable(
    spark, tmp_path, n_train, expected
):
    rows = [(i * 5, "train", [i], [1.0]) for i in range(n_train)] + [
        (99, "test", [0], [2.0])
    ]
    path = str(tmp_path / "shards")
    vectors_df = create_local_dataframe(
        spark,
        rows,
        "id bigint, split string, term_ids array<int>, term_counts array<float>",
    )
    shards.write_shards(vectors_df, path, "id")
    assert [
        row.shard for row in sorted(shards.read_shards(spark, path, "id").collect())
    ] == [*expected, 0]
    assert spark.read.parquet(f"{path}/split=train/shard=7").count() == 3
