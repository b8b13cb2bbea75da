import pytest

from gapfold import cli
from gapfold.errors import SettingsError
from gapfold.plans import blending, training


def test_job_writes_result(spark, tiny, tmp_path):
    assert (
        cli.main(
            [
                "numeric_histograms",
                tiny,
                "--set",
                "bins=4",
                "--result",
                str(tmp_path / "bins"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "bins")).count() == 9 * 4


def test_validation_failure_returns_nonzero_exit_code(spark, odd, tmp_path, capsys):
    assert cli.main(["validate_deliveries", odd, "--output", str(tmp_path)]) == 1
    assert "refused" in capsys.readouterr().err


@pytest.mark.parametrize("assignment", ["colour=1", "blend=3", 'blend={"colour": 1}'])
def test_rejects_invalid_options(assignment):
    with pytest.raises(SettingsError):
        cli.parse_job_options(blending.blend_runs_fixed, [assignment])
