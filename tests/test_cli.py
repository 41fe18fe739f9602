"""The command-line runner writes a job's result and refuses to replace existing output."""

import pytest

from datasets import sf
from frame_checks import assert_frames_match
from marketlens.__main__ import main
from marketlens.plans import explore


def test_cli_writes_the_job_result(spark, tmp_path):
    out = str(tmp_path / "out")
    main(["top_players_by_year", sf("sf0.001"), out])
    got = spark.read.parquet(out).toPandas()
    want = explore.top_players_by_year(spark, sf("sf0.001")).toPandas()
    assert_frames_match(got, want)
    with pytest.raises(Exception):
        main(["top_players_by_year", sf("sf0.001"), out])
