"""The ERP extract tables: their schemas and how to read them.

Each table is a Parquet dataset (one file or a folder of files) named
``<name>.parquet`` under a tables folder. Reading with the declared schema
skips schema inference on the driver; Catalyst then prunes columns and pushes
filters into the Parquet scan for every query built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampType()
QTY = T.DecimalType(18, 3)
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The seven-part key of a material document item.
MATDOC_KEYS = ["mandt", "key1", "key2", "key3", "key4", "key5", "key6"]

_MATDOC_FIELDS = (
    [(k, S) for k in MATDOC_KEYS]
    + [
        ("matnr", S),
        ("werks", S),
        ("lgort", S),
        ("charg", S),
        ("mjahr", S),
        ("budat", D),
        ("bwart", S),
        ("shkzg", S),
        ("erfmg", QTY),
        ("meins", S),
        ("dmbtr", MONEY),
        ("waers", S),
        ("bukrs", S),
        ("sobkz", S),
        ("insmk", S),
        ("bstaus_sg", S),
        ("recordstamp", TS),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "matdoc": _schema(*_MATDOC_FIELDS),
    "matdoc_raw": _schema(*_MATDOC_FIELDS, ("operation_flag", S)),
    "material_ledger": _schema(
        ("materialnumber_matnr", S),
        ("valuationarea_bwkey", S),
        ("fiscalyear", S),
        ("postingperiod", S),
        ("movingaverageprice", MONEY),
        ("standardcost_stprs", MONEY),
        ("priceunit_peinh", T.IntegerType()),
    ),
    "material_texts": _schema(
        ("materialnumber_matnr", S),
        ("materialtext_maktx", S),
        ("baseunit_meins", S),
        ("materialtype_mtart", S),
        ("createdon_ersda", D),
    ),
    "stock_weekly": _schema(
        ("materialnumber_matnr", S),
        ("plant_werks", S),
        ("materialtext_maktx", S),
        ("baseunitofmeasure_meins", S),
        ("weekenddate", D),
        ("safetystock_eisbe", QTY),
        ("stockcharacteristic", S),
        ("quantityweeklycumulative", QTY),
        ("amountweeklycumulative", MONEY),
    ),
    "stock_monthly": _schema(
        ("materialnumber_matnr", S),
        ("plant_werks", S),
        ("monthenddate", D),
        ("quantitymonthlycumulative", QTY),
        ("totalconsumptionquantity", QTY),
    ),
    "po_headers": _schema(
        ("ebeln", S),
        ("lifnr", S),
        ("bsart", S),
        ("bukrs", S),
        ("waers", S),
        ("bedat", D),
    ),
    "po_items": _schema(
        ("ebeln", S),
        ("ebelp", S),
        ("matnr", S),
        ("werks", S),
        ("menge", QTY),
        ("meins", S),
        ("netpr", MONEY),
        ("elikz", S),
        ("loekz", S),
        ("aedat", D),
    ),
    "po_schedule": _schema(
        ("ebeln", S),
        ("ebelp", S),
        ("etenr", S),
        ("eindt", D),
        ("menge", QTY),
        ("wemng", QTY),
    ),
    "pnl_lines": _schema(
        ("companycode", S),
        ("fiscalyear", S),
        ("fiscalperiod", S),
        ("glaccount", S),
        ("glparenttext", S),
        ("glnodetext", S),
        ("amountintargetcurrency", MONEY),
        ("amountinlocalcurrency", MONEY),
        ("ledgeringeneralledgeraccounting", S),
        ("languagekey_spras", S),
        ("currencykey", S),
    ),
    "ar_invoices": _schema(
        ("invoice_id", S),
        ("posting_date", D),
        ("net_due_date", D),
        ("amount", MONEY),
        ("clearing_document", S),
        ("clearing_date", D),
        ("companycode", S),
        ("customer_kunnr", S),
    ),
    "bw_transformations": _schema(
        ("tranid", S),
        ("objvers", S),
        ("sourcetype", S),
        ("sourcename", S),
        ("targettype", S),
        ("targetname", S),
        ("changed_at", TS),
    ),
    "change_doc_items": _schema(
        ("objectclas", S),
        ("object_value", S),
        ("change_number", S),
        ("tabname", S),
        ("fname", S),
        ("table_key", S),
        ("chngind", S),
        ("old_value", S),
        ("new_value", S),
        ("changed_at", TS),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one ERP table; known tables use their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one ERP table as a stream of newly arriving Parquet files.

    A table stored as a single file is streamed from its folder with a file
    name filter; a table stored as a folder of files is streamed whole.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


class Tables:
    """Typed access to the tables of one folder: ``Tables(spark, dir).matdoc``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
