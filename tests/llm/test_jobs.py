"""End-to-end CLI tests for the jobs, using each job's output as the next job's input."""

import shlex

import pytest

from barloom import cli
from barloom.llm import corpus
from barloom.llm.jobs import JOBS
from barloom.llm.token_records import read_token_records
from barloom.llm.toxicity import ToxicityModel, load_model, save_model
from barloom.llm.vocabulary import get_vocabulary_path


@pytest.fixture
def run(spark, setting, small_dir, tmp_path):
    """Return a function that runs a CLI job into a new named directory and counts output rows."""
    setting("spark.sql.session.timeZone", "UTC")
    paths = {
        "data": small_dir,
        "out": tmp_path,
        "pieces": get_vocabulary_path(corpus.SENTENCEPIECE_MODEL_FILE),
    }

    def run_job(command: str, output_name: str, count: bool = True) -> int | None:
        args = [arg.format(**paths) for arg in shlex.split(command)]
        assert cli.main([*args, f"{tmp_path}/{output_name}"], JOBS) == 0
        return (
            spark.read.parquet(f"{tmp_path}/{output_name}").count() if count else None
        )

    return run_job


def test_jobs_chain_from_documents_to_token_records(spark, run, tmp_path):
    input_args = "--documents {data}/documents.parquet"
    assert (
        run(
            f"fit-toxicity {input_args} --labels {{data}}/labels.parquet --model",
            "model",
        )
        == 1
    )
    n_clean = run(f"drop-toxic {input_args} --model {{out}}/model --output", "clean")
    assert (
        run("drop-near-duplicates --documents {out}/clean --output", "distinct")
        < n_clean
    )
    weights = """'{{"src0": 3, "src1": 1}}'"""
    n_mixed = run(
        f"mix-sources --documents {{out}}/distinct --weights {weights} --output",
        "mixed",
    )
    for job in ("count-tokens", "encode-pieces"):
        assert (
            run(job + " --documents {out}/mixed --vocabulary {pieces} --output", job)
            == n_mixed
        )
    run(
        "write-token-records --documents {out}/encode-pieces --output",
        "records",
        count=False,
    )
    assert read_token_records(spark, f"{tmp_path}/records").count() == n_mixed > 0


def test_page_chat_and_vector_jobs_write_expected_row_counts(run):
    run("archive-pages --pages {data}/pages.parquet --output", "archives", count=False)
    assert run("extract-pages --archives {out}/archives --output", "pages") == 50
    assert (
        run("format-chats --turns {data}/conversations.parquet --output", "chats") == 20
    )
    input_args = (
        "--queries {data}/embeddings.parquet --vectors {data}/embeddings.parquet"
    )
    assert run(f"search-vectors {input_args} --k 2 --exact --output", "nearest") == 1000


def test_toxicity_model_save_load_round_trip(spark, tmp_path):
    # The words are synthetic test data.
    model = ToxicityModel(
        {"grubwit": 4.5}, {"vorx": 2.0}, -0.01, 0.003, 0.1, (-4.0, 2.0)
    )
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == model
