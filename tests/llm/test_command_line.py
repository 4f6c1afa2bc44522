import pyarrow.parquet as pq

from seekerlens.llm import __main__ as command_line
from tests.llm.support import documents
from tests.support import rows


def test_runs_query_on_data_directory_and_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda master: spark)
    # The email address is synthetic.
    pq.write_table(
        documents(spark, ["to a@b.org"]).toArrow(), tmp_path / "documents.parquet"
    )
    output_path = str(tmp_path / "found")
    command_line.main(
        ["personal_data", "--data", str(tmp_path), "--output", output_path]
    )
    assert rows(spark.read.parquet(output_path), "spans") == [("email:3:10",)]
