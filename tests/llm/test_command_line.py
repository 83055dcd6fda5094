"""Tests for running corpus jobs by name from the command line."""

import pytest

from settlemill.llm.__main__ import JOBS, main
from settlemill.llm.language_model import LanguageModel
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import stored


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__.splitlines()[0] in help_text
        for name, job in JOBS.items()
    )


def test_job_saves_scores_and_model_that_reproduces_them(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model_dir = f"{tmp_path}/model"
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    main(
        [
            "language_model_scores",
            str(tmp_path),
            f"output={model_dir}",
            "--save",
            f"{tmp_path}/scores",
        ],
        spark,
    )
    saved = {row["doc_id"]: row["score"] for row in stored(tmp_path / "scores")}
    recomputed = {
        row.doc_id: row.score
        for row in LanguageModel(spark, model_dir).score(docs).collect()
    }
    assert len(saved) == len(EDGE_CASE_TEXTS) and recomputed == pytest.approx(saved)
