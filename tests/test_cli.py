import json

import pytest

from starmill import cli
from starmill.storage.published import PublishedTable


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, **options) -> str:
        cli.main([command, *(f"--{name}={value}" for name, value in options.items())])
        return capsys.readouterr().out

    return run_command


def test_queries_lists_every_query_with_description(run):
    assert all(query.__doc__ for query in cli.get_named_queries().values())
    assert len(run("queries").splitlines()) == len(cli.get_named_queries())


def test_query_publishes_result(spark, run, tiny_dir, tmp_path):
    assert "rating_5" in run(
        "query", name="top_title_breakdown", data=tiny_dir, output=tmp_path
    )
    assert PublishedTable(spark, str(tmp_path)).read().count() == 10


def test_unknown_query_exits_with_usage_error(run, tiny_dir):
    with pytest.raises(SystemExit):
        run("query", name="nothing", data=tiny_dir)


def test_recommend_and_stream_use_trained_model(run, awkward_dir, tmp_path):
    model = tmp_path / "model"
    run("train", data=awkward_dir, output=model, rank=3, iterations=2)
    recommendations = run(
        "recommend", data=awkward_dir, model=model, customer=1000, n=3
    )
    assert "|   3|" in recommendations and "|   4|" not in recommendations
    errors = run(
        "stream", job="error", data=awkward_dir, model=model, output=tmp_path / "errors"
    )
    assert "2006-01-28" in errors


def test_flatten_and_watch_produce_same_output(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("7:\n101,4,2004-02-29\n")
    flattened = run("flatten", blocks=tmp_path / "in", output=tmp_path / "flat")
    assert "2004-02-29" in flattened
    assert run("watch", folder=tmp_path / "in", output=tmp_path / "loaded") == flattened


def test_pipeline_stages_run_individually_from_raw_files(spark, run, tmp_path):
    blocks, titles, data, model = (
        tmp_path / n for n in ("in", "titles.csv", "tables", "model")
    )
    blocks.mkdir()
    titles.write_text("".join(f"{movie},1999,Title {movie}\n" for movie in range(6)))
    for movie in range(6):
        lines = (f"{c},{1 + (c * movie) % 5},2004-03-01\n" for c in range(movie, 40))
        (blocks / f"{movie}.txt").write_text(f"{movie}:\n" + "".join(lines))
    assert "|    6|   35|" in run("append", blocks=blocks, titles=titles, output=data)
    assert "225" in run("explore", data=data, output=tmp_path / "reports")
    run("train", data=data, output=model, iterations=2, split="random", share=0.5)
    run(
        "evaluate",
        data=data,
        model=model,
        output=tmp_path / "scores",
        split="random",
        share=0.5,
    )
    assert "Title 5" in run("recommend", data=data, model=model, customer=4)
    assert PublishedTable(spark, f"{tmp_path}/scores/violin").read().count() == 500


def test_sql_script_binds_parameters_and_overwrites_results_on_rerun(
    spark, run, tiny_dir, tmp_path
):
    script = tmp_path / "script.sql"
    script.write_text(
        "-- name: chosen\nSELECT * FROM ratings WHERE rating = :stars;\n"
        "-- name: labelled\nSELECT DISTINCT rating, :label AS label FROM chosen"
    )
    for rating in (1, 4):
        params = json.dumps({"stars": rating, "label": "it's; -- data"})
        run("sql", data=tiny_dir, script=script, output=tmp_path, values=params)
        published_df = PublishedTable(spark, f"{tmp_path}/labelled").read()
        assert published_df.collect() == [(rating, "it's; -- data")]
    script.write_text("SELECT 1")
    with pytest.raises(ValueError, match="needs a name"):
        run("sql", data=tiny_dir, script=script, output=tmp_path)
