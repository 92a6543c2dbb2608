"""Tests for the command-line interface."""

from pathlib import Path

from ridemill.catalog import JOBS, TOOLS
from ridemill.cli import build_parser, main
from ridemill.plans.demand.by_zone import top_zones_by_season_period
from ridemill.plans.questions.sheets import answer_questions_as_asked
from ridemill.services import SERVICES
from ridemill.sources.raw import get_input_path
from tests.comparing import collect_sorted_rows
from tests.making import ZONE_LINES, append_to_tables, record


def test_every_job_has_subcommand_and_readme_entry():
    parser = build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for job in JOBS:
        assert parser.parse_args([job.__name__, "folder"]).job is job
    for job in (*JOBS, *TOOLS):
        assert job.__name__ in parser.format_help()
        assert f"`{job.__name__}`" in readme


def test_passes_options_to_job_and_writes_result(spark, awkward, target):
    main(["top_zones_by_season_period", awkward, "--top", "1", "--output", target])
    expected_df = top_zones_by_season_period(spark, awkward).filter("rides_rank = 1")
    assert collect_sorted_rows(spark.read.parquet(target)) == collect_sorted_rows(
        expected_df
    )


def test_prints_result_when_output_path_is_omitted(spark, warehouse, capsys):
    main(
        [
            "query_warehouse",
            warehouse,
            "SELECT zone_name FROM zones WHERE locationid = 8",
        ]
    )
    assert "Nobody starts here" in capsys.readouterr().out


def test_warehouse_can_be_built_step_by_step(spark, tmp_path, target):
    for service in SERVICES:
        data_dir = append_to_tables(tmp_path, **{service.raw_table: [record(service)]})
        source_path = get_input_path(data_dir, service.raw_table)
        main(
            [
                "load_service_files",
                service.name,
                source_path,
                f"{target}/{service.name}",
            ]
        )
    (tmp_path / "zones.csv").write_text("\n".join(ZONE_LINES), encoding="utf-8")
    main(["load_zone_file", str(tmp_path / "zones.csv"), target])
    main(["combine_service_tables", target])
    assert ("zone", "Harbour", 3) in collect_sorted_rows(
        answer_questions_as_asked(spark, target)
    )
