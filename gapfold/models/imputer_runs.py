"""Imputer runs: fit the fold imputers, evaluate them against the quality gate, and export their latents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import SettingsError, StorageError
from gapfold.functions import sql
from gapfold.functions.patterns import field_bits
from gapfold.models.fold_imputers import FoldImputers
from gapfold.models.folds import Dataset, Folds
from gapfold.models.imputer import ImputerSettings
from gapfold.operators.cell_masks import CellMasker
from gapfold.operators.reconstruction import (
    ReconstructionGate,
    field_metrics,
    masked_huber_loss,
    run_decisions,
)
from gapfold.operators.reshape import explode_values, summarize
from gapfold.operators.sampling import require_same_folds
from gapfold.operators.scaling import compute_fold_medians
from gapfold.operators.validation import (
    require_no_violations,
    run_checks,
    unique_id_checks,
)
from gapfold.runtime import create_literal_df, materialized, run_concurrently
from gapfold.sources import files
from gapfold.sources.versions import Output, Version
from gapfold.sources.workspace import Workspace
from gapfold.spec import TableSpec


def _explode_observed_cells(
    predictions_df: DataFrame, spec: TableSpec, *keep_cols: str
) -> DataFrame:
    def build_cell_struct(name: str, bit: int) -> str:
        is_masked = sql.has_bit("hidden", bit)
        prediction = f"IF({is_masked}, recon_{name}, NULL)"
        return sql.struct(
            field=sql.literal(name),
            hidden=is_masked,
            y_true=sql.observed(name),
            y_pred=prediction,
        )

    cells = sql.array(
        build_cell_struct(name, bit) for name, bit in field_bits(spec.core).items()
    )
    return predictions_df.selectExpr(*keep_cols, f"inline({cells})").dropna(
        subset="y_true"
    )


def reconstruction_cells(
    imputers: FoldImputers, folds: Folds, masker: CellMasker, repeats: int = 3
) -> DataFrame:
    """Evaluate single-seed imputers on fixed validation masks: one row per input row, repeat and observed core cell.

    Masked cells have a prediction ``y_pred``. Every cell has its training fold's ``median_baseline``.
    """
    masked_df, medians_df = run_concurrently(
        folds.spark,
        lambda: materialized(masker.validation_bank(folds.rows, repeats), ["fold"]),
        lambda: compute_fold_medians(folds.rows, folds.spec.core, folds.n_folds).toDF(
            "fold", "field", "median_baseline"
        ),
    )
    predictions_df = imputers.out_of_fold(masked_df, "hidden").withColumns(
        masker.texts()
    )
    cells_df = _explode_observed_cells(
        predictions_df, folds.spec, "id", "repeat_no", "fold", "mask_pattern"
    )
    return cells_df.join(F.broadcast(medians_df), ["fold", "field"])


def compute_single_cell_losses(
    imputers: FoldImputers, folds: Folds, delta: float
) -> DataFrame:
    """Return each ``fold``'s Huber loss on its ``n_cells`` observed core validation cells, masked one at a time.

    ``valid_loss`` is the imputer's loss, and ``median_loss`` is the baseline loss of predicting the training median.
    """
    spec = folds.spec
    masked_df = explode_values(folds.rows, "hidden", field_bits(spec.core).values())
    medians_df = compute_fold_medians(folds.rows, spec.core, folds.n_folds).toDF(
        "fold", "field", "median"
    )
    cells_df = _explode_observed_cells(
        imputers.out_of_fold(masked_df, "hidden"), spec, "fold"
    ).filter("hidden")
    predictions_df = cells_df.join(
        F.broadcast(medians_df), ["fold", "field"]
    ).selectExpr(
        "fold",
        "field",
        "y_true",
        "stack(2, 'imputer', y_pred, 'median', median) AS (run_id, y_pred)",
    )
    stds = [
        {"fold": fit.fold, "feature": name, "std": std}
        for fit, imputer in imputers.by_fit.items()
        for name, (_, std) in imputer.inputs.moments.items()
    ]
    return summarize(
        masked_huber_loss(
            predictions_df,
            create_literal_df(
                folds.spark, "fold int, feature string, std double", stds
            ),
            delta,
        ),
        ["fold"],
        n_cells="max(n_cells)",
        valid_loss="max(IF(run_id = 'imputer', loss, NULL))",
        median_loss="max(IF(run_id = 'median', loss, NULL))",
    )


def _average_encoder_outputs(
    encoded_df: DataFrame, latent_size: int, recon_cols: Sequence[str]
) -> DataFrame:
    latent = sql.array(f"avg(latent[{i}])" for i in range(latent_size))
    means = {name: f"avg({name})" for name in recon_cols}
    return summarize(
        encoded_df, ["id"], n_encoders="int(count(*))", latent=latent, **means
    )


def _require_complete_latents(
    encoded_df: DataFrame, recon_cols: Sequence[str], n_ids: int, n_encoders: int
) -> None:
    all_finite = f"forall(concat(latent, {sql.array(recon_cols)}), value -> abs(value) < double('inf'))"
    checks = unique_id_checks() | {
        ("missing_id", "id"): f"abs({n_ids} - count(*))",
        ("missing_encoder", "n_encoders"): f"count_if(n_encoders != {n_encoders})",
        ("not_finite", "any output"): f"count_if({all_finite} IS NOT TRUE)",
    }
    require_no_violations(
        run_checks(encoded_df, checks),
        "latents must hold every id exactly once, with finite values",
    )


def require_unused_output_dir(output: Output) -> None:
    """Raise if the output directory already exists. Latents from different encoders must never be mixed."""
    if files.exists(output.spark, output.folder):
        raise StorageError(f"{output.folder} already exists")


class ImputerRun:
    """An imputer run in a workspace, with versioned ``models`` and ``evaluation`` outputs."""

    def __init__(self, workspace: Workspace, run_id: str):
        self.spark = workspace.spark
        self.run_id = run_id
        self._code_version = workspace.code_version
        self.models = workspace.output("imputers", run_id, "models")
        self.evaluation = workspace.output("imputers", run_id, "evaluation")

    def train(
        self,
        data: Dataset,
        folds: Folds,
        settings: ImputerSettings = ImputerSettings(),
        gate: ReconstructionGate = ReconstructionGate(),
        smoke: bool = False,
    ) -> Version:
        """Fit and evaluate the imputers, then publish ``cells``, ``field_metrics`` and the ``gate`` decision.

        If ``folds`` contains only a subset of its fits, the run's mode is ``probe``.
        """
        if len(folds.seeds) != 1:
            raise SettingsError("an imputer run is evaluated on the folds of one seed")
        masker = CellMasker.imitating(data.test, data.spec.core, folds.seeds[0])
        lineage = {"data_hashes": data.fingerprints, "git_sha": self._code_version}
        imputers = FoldImputers.fit(self.models, folds, masker, settings, **lineage)
        version = self.evaluation.draft()
        cells_df = version.write("cells", reconstruction_cells(imputers, folds, masker))
        masked_df = cells_df.filter("hidden").withColumn("run_id", F.lit(self.run_id))
        metrics_df = version.write(
            "field_metrics", field_metrics(masked_df, data.spec.core, folds.n_folds)
        )
        decision = version.write(
            "gate", run_decisions(gate.decide(metrics_df, data.spec))
        ).first()
        passed = decision is not None and decision.run_passed
        mode = (
            "smoke" if smoke else "probe" if len(folds.fits) < folds.n_folds else "full"
        )
        return version.commit(
            models=imputers.version.name,
            mode=mode,
            gate_passed=passed,
            git_sha=self._code_version,
        )

    @property
    def may_publish(self) -> bool:
        """Whether the current models come from a full run and passed the quality gate."""
        manifest = self.evaluation.current().manifest
        return (
            manifest["gate_passed"]
            and manifest["mode"] == "full"
            and manifest["models"] == self.models.current().name
        )

    def approved_models(self) -> Version:
        """Return the current models, or raise ``StorageError`` if :attr:`may_publish` is false."""
        if not self.may_publish:
            raise StorageError(
                f"imputer run {self.run_id} is a smoke run or a probe, or did not pass the gate"
            )
        return self.models.current()

    def export_latents(self, data: Dataset, folds: Folds, output: Output) -> Version:
        """Publish the output of :meth:`encode` to a new directory. Raises unless :attr:`may_publish` is true."""
        self.approved_models()
        require_unused_output_dir(output)
        return self.encode(data, folds, output.draft())

    def encode(self, data: Dataset, folds: Folds, version: Version) -> Version:
        """Reload the models and write the encoded ``train`` (out of fold), ``test_by_fold`` and ``test_mean`` tables."""
        imputers = FoldImputers.load(self.models)
        manifest = imputers.version.manifest
        latent_size = manifest["settings"]["latent_size"]
        if not latent_size or manifest["data_hashes"] != data.fingerprints:
            raise StorageError(
                f"imputer run {self.run_id} has no latents for this data"
            )
        recon_cols = [f"recon_{name}" for name in data.spec.core]
        columns = ["id", "fold AS encoder_fold", "latent", *recon_cols]
        n_rows = {
            "train": sum(map(folds.n_validation, folds.fits)),
            "test": data.fingerprints["test"]["n_rows"],
        }

        def write_train() -> None:
            encoded_df = imputers.out_of_fold(folds.rows).selectExpr(
                *columns, "1 AS n_encoders"
            )
            _require_complete_latents(
                version.write("train", encoded_df),
                recon_cols,
                n_rows["train"],
                n_encoders=1,
            )

        def write_test() -> None:
            encoded_df = imputers.by_every_fold(data.test).selectExpr(*columns)
            means_df = _average_encoder_outputs(
                version.write("test_by_fold", encoded_df, ["encoder_fold"]),
                latent_size,
                recon_cols,
            )
            _require_complete_latents(
                version.write("test_mean", means_df),
                recon_cols,
                n_rows["test"],
                n_encoders=folds.n_folds,
            )

        def check_folds() -> None:
            require_same_folds(
                imputers.fold_table,
                folds.table,
                "the encoders were trained on other folds",
            )

        run_concurrently(self.spark, write_train, write_test, check_folds)
        return version.commit(
            source_run=self.run_id,
            git_sha=self._code_version,
            columns=["latent", *recon_cols],
            latent_size=latent_size,
            folds=[fit.fold for fit in folds.fits],
            n_rows=n_rows,
        )
