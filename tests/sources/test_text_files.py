import pytest

from millrace.plans.run_logs.files import parse_log_files
from millrace.sources.text_files import read_text_chunks
from tests.support import assert_rows_equal, make_df

LARGE_LOG_PATH = "dag_id=é %20/run_id=manual__00:00+00:00/task_id=t/attempt=1.log"
DAG_PROCESSOR_DIR = "dag_processor/2026-04-01/main"

# The log lines are synthetic test data.
LOG_LINE = '{"timestamp": "2026-04-01T00:00:00Z"}'
FILES = {
    LARGE_LOG_PATH: "\r\n".join(f"linë {i}" * (i % 4) for i in range(500)),
    f"{DAG_PROCESSOR_DIR}/a.py.log": "\r\nonly",
    f"{DAG_PROCESSOR_DIR}/_helpers.py.log": f"\ufeff{LOG_LINE}\n{LOG_LINE}\n\r",
    f"{DAG_PROCESSOR_DIR}/__init__.py.log": LOG_LINE,
    f"{DAG_PROCESSOR_DIR}/_shared/b.py.log": f"{LOG_LINE}\n" * 10,
    f"{DAG_PROCESSOR_DIR}/.hidden/.c.py.log": "x" * 3000,
    f"{DAG_PROCESSOR_DIR}/empty.py.log": "",
}


@pytest.mark.parametrize(("block_bytes", "parts_of_large"), [(38, 190), (2**20, 1)])
def test_chunked_read_matches_whole_file_for_any_name_and_size(
    spark, tmp_path, block_bytes, parts_of_large
):
    root = tmp_path / "log tree"
    for name, body in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(body.encode())
    chunks_df = read_text_chunks(spark, str(root), ".log", block_bytes)
    assert (
        chunks_df.filter(chunks_df.file_path == LARGE_LOG_PATH).count()
        >= parts_of_large
    )
    lines = parse_log_files(chunks_df).toArrow()
    assert_rows_equal(
        lines,
        parse_log_files(make_df(spark, "file_path string, body string", FILES.items())),
    )
    record_numbers = {
        row["record_no"]
        for row in lines.to_pylist()
        if row["file_path"] == LARGE_LOG_PATH
    }
    assert record_numbers == {i + 1 for i in range(500) if i % 4}


def test_empty_directory_yields_no_chunks_and_missing_directory_raises(spark, tmp_path):
    assert read_text_chunks(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_text_chunks(spark, str(tmp_path / "missing"))
