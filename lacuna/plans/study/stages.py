"""Persisted study stages, reused by later runs with the same inputs and settings."""

import hashlib
import posixpath
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.patterns import instances_of
from lacuna.operators.profiles import extract_profiles, linked_profiles
from lacuna.plans.extracts.taxons import class_aliases, class_common_names
from lacuna.session import run_concurrently
from lacuna.sources import files
from lacuna.sources.delimited import read_tsv, write_tsv
from lacuna.sources.snapshots import read_snapshot, write_snapshot
from lacuna.sources.tables import GRAPH_TABLES, load_graph, table_path

TAXON_PROFILES = "taxon_profiles"
COMMONS_PROFILES = "commons_profiles"
TAXON_COUNT = "taxon_count"


class StudySettings(NamedTuple):
    """The classes, language and properties that define a study."""

    taxon_class: str
    commons_class: str
    language: str
    common_name_property: str
    of_qualifier: str
    different_from_property: str


class StudyStages:
    """Writes each stage to its own directory under ``root`` and adds a marker file on completion."""

    def __init__(
        self, spark: SparkSession, data_dir: str, root: str, settings: StudySettings
    ):
        self._spark = spark
        self._root = root
        self._settings = settings
        self._graph = load_graph(spark, data_dir, check=True)
        input_metadata = [
            files.describe(spark, table_path(data_dir, table)) for table in GRAPH_TABLES
        ]
        self._fingerprint = hashlib.sha256(
            repr([input_metadata, settings]).encode()
        ).hexdigest()

    def snapshots(self) -> list[DataFrame]:
        """Return the sampled taxon profiles, all commons profiles, and a single-row ``taxons`` count."""
        return run_concurrently(
            self._spark, self._taxon_profiles, self._commons_profiles, self._taxon_count
        )

    def snapshot(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return stage ``name``, building it only if incomplete, since building a plan can trigger Spark jobs."""
        return read_snapshot(
            self._spark,
            self._ensure(name, lambda path: write_snapshot(build_fn(), path)),
        )

    def _taxon_profiles(self) -> DataFrame:
        """Return profiles for the sample, defined by the saved alias and common name extracts."""
        (terms, statements, _), settings = self._graph, self._settings
        class_id = settings.taxon_class
        language = settings.language
        aliases = self._extract(
            "taxon_aliases", class_aliases(terms, statements, class_id, language)
        )
        common_names = class_common_names(
            statements, class_id, language, settings.common_name_property
        )
        profiles = extract_profiles(
            aliases, self._extract("taxon_common_names", common_names), terms, language
        )
        # Both alias columns come from the same graph here, so keep only one.
        profiles = profiles.drop("term_aliases").withColumnRenamed(
            "query_aliases", "aliases"
        )
        return self.snapshot(TAXON_PROFILES, lambda: profiles)

    def _commons_profiles(self) -> DataFrame:
        settings = self._settings
        options = (
            settings.commons_class,
            settings.language,
            settings.of_qualifier,
            settings.different_from_property,
        )
        return self.snapshot(
            COMMONS_PROFILES, lambda: linked_profiles(self._graph, *options)
        )

    def _taxon_count(self) -> DataFrame:
        taxons = instances_of(self._graph.statements, self._settings.taxon_class)
        return self.snapshot(
            TAXON_COUNT, lambda: taxons.agg(F.count("*").alias("taxons"))
        )

    def _extract(self, name: str, names_df: DataFrame) -> DataFrame:
        extract_df = names_df.drop("language")
        path = self._ensure(name, lambda path: write_tsv(extract_df, path, null=""))
        return read_tsv(self._spark, path, extract_df.schema, null="")

    def _ensure(self, name: str, write_fn: Callable[[str], object]) -> str:
        path = posixpath.join(self._root, name)
        marker = posixpath.join(path, f"_FINISHED_{self._fingerprint}")
        if not files.exists(self._spark, marker):
            write_fn(path)
            files.touch(self._spark, marker)
        return path
