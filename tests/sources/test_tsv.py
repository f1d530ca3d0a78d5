"""Test that TSV files match the exact bulk-load format and round-trip without data loss."""

import pytest

from ringback.sources.tsv import read_tsv, write_tsv
from tests.support.frames import make_df, sort_rows, collect_sorted

SERIALIZED_VALUES = {
    None: "\\N",
    "": "",
    " padded ": " padded ",
    "back\\slash\\": "back\\slash\\",
    "a\tb": '"a\tb"',
    "a\nb": '"a\nb"',
    "a\rb": '"a\rb"',
    "a\r\n\r\nb": '"a\r\n\r\nb"',
    'say "hi"': '"say ""hi"""',
    '"': '""""',
    '""\\"': '"""""\\"""',
    "é😀": "é😀",
}


def read_part_files(folder) -> str:
    return b"".join(
        path.read_bytes() for path in sorted(folder.glob("part-*"))
    ).decode()


@pytest.mark.parametrize("null_token", ["\\N", ""])
def test_fields_are_quoted_only_where_needed(spark, tmp_path, null_token):
    df = make_df(spark, "n int, text string", list(enumerate(SERIALIZED_VALUES)))
    write_tsv(df.orderBy("n"), str(tmp_path / "out"), null_token)
    serialized = (SERIALIZED_VALUES | {None: null_token}).values()
    assert read_part_files(tmp_path / "out") == "".join(
        f"{n}\t{text}\n" for n, text in enumerate(serialized)
    )


def test_round_trip_preserves_values_except_null_token(spark, tmp_path):
    texts = [*SERIALIZED_VALUES, "#first", "nul\0", "x" * 50_000, "\\N"]
    rows = [(first, "middle", last) for first in texts for last in texts]
    folder = str(tmp_path / "out")
    write_tsv(make_df(spark, "a string, b string, c string", rows), folder)
    expected = (
        tuple(None if value == "\\N" else value for value in row) for row in rows
    )
    assert collect_sorted(read_tsv(spark, [folder], ["a", "b", "c"])) == sort_rows(
        expected
    )
