"""Declared schemas of the ten lab warehouse tables.

Each table is described once: its source column names and types (as the
warehouse returns them, lower case), the display name every extract gives a
column, and the declared primary key.  Everything else in the package refers
to these specs instead of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
DOUBLE = T.DoubleType()
INT = T.IntegerType()


@dataclass(frozen=True)
class Column:
    source: str
    display: str
    dtype: T.DataType = STRING


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str | None
    """Declared primary key (source name); ``None`` when it must not be used."""
    scan_order: tuple[str, ...] | None = None
    """Source columns in the order a scan returns them, if not declaration order."""

    @property
    def source_names(self) -> list[str]:
        return [c.source for c in self.columns]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.source, c.dtype, True) for c in self.columns])

    def column(self, source: str) -> Column:
        for c in self.columns:
            if c.source == source:
                return c
        raise KeyError(source)

    def scan_columns(self) -> list[Column]:
        order = self.scan_order or tuple(self.source_names)
        return [self.column(s) for s in order]

    def display_key(self) -> str | None:
        return self.column(self.key).display if self.key else None


PROJECTS = TableSpec(
    "projects",
    (
        Column("projectid", "ProjectID"),
        Column("animaltype", "AnimalType"),
        Column("geneticline", "GeneticLine"),
        Column("client", "Client"),
        Column("externalclient", "ExternalClient"),
        Column("country", "Country"),
        Column("samplingdate", "SamplingDate"),
    ),
    key="projectid",
)

KITS_PROD = TableSpec(
    "kits_prod",
    (
        Column("kitid", "KitID"),
        Column("projectid", "ProjectID"),
        Column("age", "Age"),
        Column("treatment", "Treatment"),
        Column("treatmentnumber", "TreatmentNumber", INT),
        Column("farm", "Farm"),
        Column("farmlocation", "FarmLocation"),
    ),
    key="kitid",
    scan_order=("kitid", "projectid", "treatment", "treatmentnumber", "age", "farm", "farmlocation"),
)

KITS_PETS = TableSpec(
    "kits_pets",
    (
        Column("kitid", "KitID"),
        Column("projectid", "ProjectID"),
        Column("groupingvar", "GroupingVariable"),
        Column("value", "Value"),
    ),
    key="kitid",
)

ANIMALS_PROD = TableSpec(
    "animals_prod",
    (
        Column("animalid", "AnimalID"),
        Column("identifier", "Identifier"),
        Column("kitid", "KitID"),
        Column("sex", "Sex"),
        Column("house", "House"),
        Column("pen", "Pen", INT),
        Column("panels", "Panels"),
    ),
    key="animalid",
)

ANIMALS_PETS = TableSpec(
    "animals_pets",
    (
        Column("animalsampleid", "AnimalSampleID"),
        Column("animalid", "AnimalID"),
        Column("kitid", "KitID"),
        Column("name", "Name"),
        Column("locationcity", "LocationCity"),
        Column("breed", "Breed"),
        Column("species", "Species"),
        Column("ageyears", "AgeYears", DOUBLE),
        Column("sampletime", "SampleTime", INT),
        Column("sex", "Sex"),
    ),
    key="animalsampleid",
)

MICROBIOME = TableSpec(
    "microbiome",
    (
        Column("sampleid", "SampleID"),
        Column("animalid", "AnimalID"),
        Column("runid", "RunID"),
        Column("samplelocation", "SampleLocation"),
        Column("alphashannon", "AlphaShannon", DOUBLE),
        Column("alphaobserved", "AlphaObserved", DOUBLE),
    ),
    key="sampleid",
)

HISTO = TableSpec(
    "histo",
    (
        Column("sampleid", "SampleID"),
        Column("score", "Score"),
        Column("animalid", "AnimalID"),
        Column("samplelocation", "SampleLocation"),
        Column("researchnumber", "ResearchNumber"),
        Column("value", "Value", DOUBLE),
        Column("uniquekey", "UniqueKey"),
    ),
    key="uniquekey",
)

GENE_EXPRESSION = TableSpec(
    "geneexpression",
    (
        Column("sampleid", "SampleID"),
        Column("platecode", "PlateCode"),
        Column("animalid", "AnimalID"),
        Column("samplelocation", "SampleLocation"),
        Column("targetgene", "TargetGene"),
        Column("deltacq", "DeltaCq", DOUBLE),
        Column("uniquekey", "UniqueKey"),
    ),
    key="uniquekey",
)

# The warehouse declares sampleid as the key of otucount, but it repeats for
# every OTU of a sample, so counts are never collapsed by key.
OTU_COUNT = TableSpec(
    "otucount",
    (
        Column("sampleid", "SampleID"),
        Column("otu", "OTU"),
        Column("value", "Value", DOUBLE),
        Column("uniquekey", "UniqueKey"),
    ),
    key=None,
)

TAXONOMY = TableSpec(
    "taxonomy",
    (
        Column("otu", "OTU"),
        Column("species", "Species"),
        Column("genus", "Genus"),
        Column("family", "Family"),
        Column("order", "Order"),
        Column("tclass", "Class"),
        Column("phylum", "Phylum"),
        Column("kingdom", "Kingdom"),
    ),
    key="otu",
    scan_order=("otu", "kingdom", "phylum", "tclass", "order", "family", "genus", "species"),
)

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        PROJECTS,
        KITS_PROD,
        KITS_PETS,
        ANIMALS_PROD,
        ANIMALS_PETS,
        MICROBIOME,
        HISTO,
        GENE_EXPRESSION,
        OTU_COUNT,
        TAXONOMY,
    )
}

# Taxonomy ranks as they follow the sample columns of an OTU matrix.
RANKS = ("Kingdom", "Phylum", "Class", "Order", "Family", "Genus", "Species")

# Column names published on the farm sample table, in order.
PROD_SAMPLE_TABLE_COLUMNS = (
    "SampleID", "AnimalID", "Identifier", "KitID", "Sex", "House", "Pen", "Panels",
    "ProjectID", "Treatment", "TreatmentNumber", "Age", "Farm", "FarmLocation",
    "RunID", "AlphaShannon", "AlphaObserved", "PlateCode", "Genes",
    "SampleLocation", "ResearchNumber", "UniqueKey", "Scores",
    "AnimalType", "GeneticLine", "Client", "ExternalClient", "Country", "SamplingDate",
)

# Column names published on the pet sample table, in order.
PETS_SAMPLE_TABLE_COLUMNS = (
    "SampleID", "KitID", "Name", "LocationCity", "Breed", "Species", "AgeYears",
    "SampleTime", "Sex", "ProjectID", "GroupingVariable", "Value", "RunID",
    "SampleLocation", "AlphaShannon", "AlphaObserved", "AnimalID",
    "AnimalType", "GeneticLine", "Client", "ExternalClient", "Country", "SamplingDate",
)
