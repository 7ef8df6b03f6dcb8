"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import gzip
import io
import posixpath
import re
import zipfile
from dataclasses import dataclass
from pathlib import Path
from xml.dom import minidom

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.builders import utc_timestamp


@dataclass
class Pca:
    """A PCA of a dense matrix by eigendecomposition of its covariance."""

    mean: pd.Series
    std: pd.Series
    axes: np.ndarray
    ratios: np.ndarray
    matrix: pd.DataFrame

    @classmethod
    def fit(cls, matrix: pd.DataFrame, n_genes: int = 500) -> "Pca":
        variances = matrix.var().round(9)
        genes = sorted(
            sorted(matrix, key=lambda gene: (-variances[gene], gene))[:n_genes]
        )
        matrix = matrix[genes]
        std = matrix.std(ddof=0).where(matrix.max() - matrix.min() > 1e-12, 0.0)
        model = cls(matrix.mean(), std, np.zeros((2, len(genes))), np.zeros(2), matrix)
        eigenvalues, eigenvectors = np.linalg.eigh(np.cov(model.z(matrix).to_numpy().T))
        for i in range(2):
            if (
                eigenvalues.sum() > 0
                and eigenvalues[-1 - i] / eigenvalues.sum() >= 1e-9
            ):
                axis = eigenvectors[:, -1 - i]
                model.axes[i] = axis * np.sign(axis[np.abs(axis).round(9).argmax()])
                model.ratios[i] = eigenvalues[-1 - i] / eigenvalues.sum()
        return model

    def z(self, matrix: pd.DataFrame) -> pd.DataFrame:
        aligned = matrix.reindex(columns=self.mean.index).fillna(0.0)
        return (aligned - self.mean) / self.std.where(self.std > 0, np.inf)

    def scores(self, matrix: pd.DataFrame) -> pd.DataFrame:
        return self.z(matrix) @ self.axes.T


def mean_matrix(df: pd.DataFrame, value_col: str) -> pd.DataFrame:
    """Pivot to a sample-by-gene matrix of mean values, with NaN for missing entries."""
    return df.groupby(["sample_id", "gene_id"])[value_col].mean().unstack()


def fit_each_study(
    df: pd.DataFrame, value_col: str, transform=lambda x: x
) -> dict[str, Pca]:
    matrices = {
        study: transform(mean_matrix(study_df, value_col).fillna(0.0))
        for study, study_df in df.groupby("dataset_accession")
    }
    return {
        study: Pca.fit(matrix)
        for study, matrix in matrices.items()
        if min(matrix.shape) > 1
    }


def pca_points(models: dict[str, Pca], df: pd.DataFrame) -> list[tuple]:
    scores = {study: model.scores(model.matrix) for study, model in models.items()}
    labels = df[["dataset_accession", "sample_id", "response_label"]].drop_duplicates()
    return [
        (study, sample, label, *scores[study].loc[sample].tolist())
        for study, sample, label in labels.itertuples(index=False)
        if study in scores
    ]


def neighbor_recall(z: pd.DataFrame, neighbors: pd.DataFrame, k: int = 5) -> float:
    """Validate one study's neighbor rows and return recall against the exact nearest neighbors."""
    k = min(k, len(z) - 1)
    assert len(neighbors) == k * len(z)
    hits = 0
    for sample, rows in neighbors.sort_values("neighbor_rank").groupby("sample_id"):
        exact_distances = np.sqrt(((z.drop(sample) - z.loc[sample]) ** 2).sum(axis=1))
        sort_keys = list(zip(rows["distance"].round(9), rows["neighbor_id"]))
        assert sort_keys == sorted(set(sort_keys))
        assert rows["neighbor_rank"].tolist() == list(range(1, k + 1))
        np.testing.assert_allclose(
            rows["distance"], exact_distances[rows["neighbor_id"]], atol=1e-8
        )
        hits += (rows["distance"] <= np.sort(exact_distances)[k - 1] + 1e-6).sum()
    return hits / len(neighbors)


def check_clusters(model: Pca, clusters: pd.DataFrame) -> None:
    """Assert one study's clusters are a k-means fixed point, no worse than a split by PC1 sign."""
    z = model.z(model.matrix)
    assert sorted(clusters["sample_id"]) == sorted(z.index)
    clusters = clusters.set_index("sample_id").loc[z.index]
    assert clusters.loc[min(z.index), "cluster_no"] == 1
    assert set(clusters["cluster_no"]) == ({1, 2} if z.to_numpy().any() else {1})

    def centroid_distances(labels: pd.Series) -> np.ndarray:
        return np.linalg.norm(z - z.groupby(labels).transform("mean"), axis=1)

    distances = centroid_distances(clusters["cluster_no"])
    np.testing.assert_allclose(clusters["distance"], distances, atol=1e-7)
    for _, centroid in z.groupby(clusters["cluster_no"]).mean().iterrows():
        assert (distances <= np.linalg.norm(z - centroid, axis=1) + 1e-7).all()
    assert (distances**2).sum() <= (
        centroid_distances(model.scores(model.matrix)[0] > 0) ** 2
    ).sum() + 1e-6


def series_records(
    file_name: str, content: bytes
) -> list[tuple[str, dict[str, str]]] | None:
    """Parse a SOFT file into (sample name, fields) pairs, or return None if it is unreadable."""
    try:
        text = (
            gzip.decompress(content) if file_name.endswith(".gz") else content
        ).decode()
    except (EOFError, OSError, UnicodeDecodeError):
        return None
    records = []
    for block in ("\n" + text).split("\n^")[1:]:
        header, *lines = (line.partition("=") for line in block.split("\n"))
        fields, position = {}, 0
        for raw_key, separator, raw_value in lines:
            key = raw_key.strip().removeprefix("!Sample_")
            value = raw_value.strip()
            if not (separator and raw_key.startswith("!Sample_")):
                continue
            if key == "characteristics_ch1":
                characteristic, _, value = value.partition(":")
                fields[f"{key}.{position}.{characteristic.strip()}"] = value.strip()
                position += 1
            else:
                fields[key] = f"{fields[key]},{value}" if key in fields else value
        if header[0].rstrip() == "SAMPLE":
            records.append((header[2].strip(), fields))
    return records


def sheet_grid(content: bytes) -> dict[int, list[str | None]] | None:
    """Return the expression sheet's rows by row number, or None if it is missing or unreadable."""

    def read_elements(entry: str, tag: str) -> list:
        return minidom.parseString(archive.read(entry)).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        parts = element.getElementsByTagName(tag)
        return "".join(node.data for part in parts for node in part.childNodes)

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        part_paths = {
            key: posixpath.join("xl", rel.getAttribute("Target")).lstrip("/")
            for rel in read_elements("xl/_rels/workbook.xml.rels", "Relationship")
            for key in (rel.getAttribute("Id"), rel.getAttribute("Type").split("/")[-1])
        }
        sheets = read_elements("xl/workbook.xml", "sheet")
        rel_ids = {
            sheet.getAttribute("name"): sheet.getAttribute("r:id") for sheet in sheets
        }
        cells = read_elements(part_paths[rel_ids["FPKM"]], "c")
        shared_strings = (
            read_elements(part_paths["sharedStrings"], "si")
            if "sharedStrings" in part_paths
            else []
        )
    except Exception:
        return None
    grid = {}
    for cell in cells:
        letters, row_no = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        column = sum(
            (ord(letter) - 64) * 26**power for power, letter in enumerate(letters[::-1])
        )
        text = get_text(cell, "v") + get_text(cell, "t")
        text = (
            get_text(shared_strings[int(text)], "t")
            if cell.getAttribute("t") == "s"
            else text
        )
        if text:
            row = grid.setdefault(int(row_no), [])
            row += [None] * (column - 1 - len(row)) + [text]
    return grid


@dataclass
class ExtractedFiles:
    """Expected result of extracting the study files into tables."""

    tables: dict[str, list[tuple]]
    fields: list[tuple]
    with_series: set[str]
    with_workbook: set[str]
    studies: set[str]


def extract_files(tables_dir: str) -> ExtractedFiles:
    def read_files(table: str) -> list[tuple]:
        rows = pq.read_table(Path(tables_dir, f"{table}.parquet")).to_pylist()
        return [
            (row["dataset_accession"], row["file_name"], row["file_bytes"])
            for row in rows
        ]

    series = {
        study: series_records(*file) for study, *file in read_files("series_files")
    }
    grids = {
        study: sheet_grid(content) for study, _, content in read_files("workbook_files")
    }
    records, sheets, rows, fields = [], [], [], []
    for study, samples in series.items():
        for name, attributes in samples or []:
            records.append(
                (len(records), study, list(attributes.items()), utc_timestamp(1))
            )
            fields += [(study, name, *attribute) for attribute in attributes.items()]
    for sheet_id, (study, grid) in enumerate(grids.items()):
        if grid is not None:
            header = grid.get(1, [])
            width = max(map(len, grid.values()), default=0)
            sheets.append(
                (
                    sheet_id,
                    study,
                    "FPKM",
                    (header + [None] * width)[:width],
                    utc_timestamp(1),
                )
            )
            rows += [
                (sheet_id, row_no, cells)
                for row_no, cells in grid.items()
                if row_no > 1
            ]
    return ExtractedFiles(
        tables={"phenotypes": records, "matrix_sheets": sheets, "matrix_rows": rows},
        fields=fields,
        with_series={study for study, samples in series.items() if samples is not None},
        with_workbook=set(grids),
        studies=set(series) | set(grids),
    )
