import os
import tempfile

from tessera.__main__ import main, named_jobs


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "top_movies_named:" in out and "hero_separation:" in out
    assert len(named_jobs()) >= 50


def test_writes_a_job_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "result")
    assert main(["people_count_by_age", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["age", "n"]
