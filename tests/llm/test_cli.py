from escapecast import cli
from escapecast.llm import jobs


def test_cli_exposes_all_corpus_jobs(spark, small_dir, tmp_path):
    parser = cli.build_parser([jobs])
    commands = cli.find_jobs([jobs])
    assert len(commands) == 13 and all(
        command in parser.format_help() for command in commands
    )
    options = [
        "--data-dir",
        small_dir,
        "--output-dir",
        str(tmp_path),
        "--captured-at",
        "2020-01-02T03:04:05",
    ]
    cli.run(spark, parser.parse_args(["archive-pages", *options]))
    assert list(tmp_path.glob("archives/*.warc.gz"))
