import pytest

from tastemill.llm.__main__ import ANALYSES, main
from tastemill.sources.tables import table
from tests.support import data_dir


def test_help_lists_every_analysis(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(ANALYSES) <= set(capsys.readouterr().out.split())


def test_analysis_writes_parquet_output(spark, tmp_path):
    output = str(tmp_path / "tokens")
    main(["tokens", data_dir("sf0.001"), output])
    assert (
        spark.read.parquet(output).count()
        == table(spark, data_dir("sf0.001"), "documents").count()
    )
