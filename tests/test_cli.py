import pytest

from fareloom import cli


@pytest.fixture
def command(spark):
    return lambda *args: cli.run(spark, cli.build_parser().parse_args(map(str, args)))


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"usage: fareloom {name}" in capsys.readouterr().out


def test_options_use_job_parameter_types_and_defaults():
    options = cli.build_parser().parse_args(
        "train-minibatch --trips a --output b --layers 8,4 --batch-size 64".split()
    )
    assert (options.layers, options.batch_size, options.rate, options.registry) == (
        (8, 4),
        64,
        0.01,
        None,
    )


def test_runs_query_by_name(spark, small_data, tmp_path, command):
    command(
        "query",
        "--name",
        "table_profile",
        "--data-dir",
        small_data,
        "--output",
        tmp_path / "profile",
    )
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 8
    with pytest.raises(LookupError, match="table_profile"):
        command("query", "--name", "unheard_of", "--data-dir", small_data)
