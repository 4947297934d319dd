import json

from postalmanac.__main__ import DONE, FAILED, NOT_FOUND, main
from postalmanac.catalog import JOBS
from tests.sample_release import EXPECTED_DIRECTORY, write_release


def test_load_then_lookup(warehouse, tmp_path, capsys):
    source_dir = str(write_release(tmp_path / "release"))
    target_args = ["--target", warehouse.root]
    load_args = ["load", "--source", source_dir, *target_args, "--table-name"]
    assert main([*load_args, "codes"]) == FAILED
    assert main([*load_args, "cep_unificado=codes"]) == DONE

    assert main(["lookup", "00700-040", *target_args, "--table", "codes"]) == DONE
    stdout = capsys.readouterr().out
    assert (
        tuple(json.loads(stdout).values()) == EXPECTED_DIRECTORY[2]
        and "Colônia" in stdout
    )
    assert main(["lookup", "99999-999", *target_args, "--table", "codes"]) == NOT_FOUND
    assert main(["lookup", "00700-040", *target_args]) == FAILED


def test_list_and_run_jobs(spark, data_folders, tmp_path, capsys):
    assert main(["jobs"]) == DONE
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

    output_path = str(tmp_path / "result")
    run_args = [
        "run",
        "release_file_check",
        "--data",
        data_folders["small"],
        "--output",
        output_path,
    ]
    assert main(run_args) == DONE
    assert spark.read.parquet(output_path).select("table_name").distinct().count() == 16
