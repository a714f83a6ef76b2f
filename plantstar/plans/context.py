"""One warehouse run: its input tables and the dimensions built from them.

The change-log tables that a run's dimensions need are parsed once into their
live images (the latest live version of every row), written to the shared
folder; every dimension is built from that small table. Facts therefore join dimensions whose inputs
are exactly sized files: the planner broadcasts a dimension when it falls
under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from plantstar.operators.keys import code_lookup
from plantstar.plans import dimensions as D
from plantstar.plans.inputs import Tables
from plantstar.session import materialize
from plantstar.sources.cdc import live_images, table_of_topic

#: Change logs, and their tables, that each dimension is built from.
DIMENSION_SOURCES = {
    "employee": {"plant_changes": {"dw_employee"}},
    "shift": {"plant_changes": {"dw_shift"}},
    "production_unit": {"plant_changes": {"dw_production_unit"}},
    "scrap_reason": {"plant_changes": {"dw_loss_record"}},
    "stop_reason": {"plant_changes": {"dw_stop_record", "dw_category"}},
    "cycle_step": {"plant_changes": {"dw_attribute", "dw_attribute_group"}},
    "attribute": {"plant_changes": {"dw_attribute"}},
    "raw_material": {"queue_changes": {"dw_integration_queue"}},
    "product": {"queue_changes": {"dw_integration_queue"}, "plant_changes": {"dw_attribute", "dw_attribute_values"}},
}


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str | Mapping[str, DataFrame], write_dims: bool = True):
        self.spark = spark
        self.tables = Tables(spark, folder) if isinstance(folder, str) else folder
        self.write_dims = write_dims
        self._dims: dict[str, DataFrame] = {}
        self._live: dict[str, list[tuple[set[str], DataFrame]]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def live(self, log: str, tables: set[str]) -> DataFrame:
        """Last live image of every row of ``tables`` in a change log, parsed once per run and written."""
        parsed = self._live.setdefault(log, [])
        for known, df in parsed:
            if tables <= known:
                return df
        df = live_images(self.tables[log].where(table_of_topic().isin(*tables)))
        parsed.append((tables, materialize(df, self.spark, "live-" + log) if self.write_dims else df))
        return parsed[-1][1]

    def _build(self, name: str) -> DataFrame:
        sources = {log: self.live(log, tables) for log, tables in DIMENSION_SOURCES[name].items()}
        if name == "employee":
            return D.load_dim_employee(**sources, employee_dim=self.tables["employee_dim"])
        return getattr(D, "load_dim_" + name)(**sources)

    def dim(self, name: str) -> DataFrame:
        if name not in self._dims:
            self._dims[name] = self._build(name)
        return self._dims[name]

    def prepare(self, *names: str) -> Warehouse:
        """Build the named dimensions concurrently (they are independent).

        Each build writes small tables; running them from several driver
        threads lets Spark schedule their jobs side by side instead of one
        after another. The change logs' live images are built first.
        """
        todo = [n for n in names if n not in self._dims]
        if not todo:
            return self
        needed: dict[str, set[str]] = {}
        for name in todo:
            for log, tables in DIMENSION_SOURCES[name].items():
                needed[log] = needed.get(log, set()) | tables
        with ThreadPoolExecutor(max_workers=len(needed)) as pool:
            list(pool.map(self.live, needed.keys(), needed.values()))
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            built = list(pool.map(lambda n: (n, self._build(n)), todo))
        for n, df in built:
            self._dims.setdefault(n, df)
        return self

    def use_live(self, log: str, images: DataFrame) -> None:
        """Build dimensions from already written live images of all tables of a change log."""
        every = set().union(*(sources.get(log, set()) for sources in DIMENSION_SOURCES.values()))
        self._live[log] = [(every, images)]

    def use_dim(self, name: str, table: DataFrame) -> None:
        """Use an already written dimension table instead of building it."""
        self._dims[name] = table

    # Code → surrogate key lookups. Built dimensions hold one member per code;
    # the employee dimension (merged into an existing table) and step names may
    # repeat, and then the lowest key wins.
    def unit_keys(self) -> DataFrame:
        return code_lookup(self.dim("production_unit"), "codigo", "sk_unidade_producao", unique=True)

    def stop_reason_keys(self) -> DataFrame:
        return code_lookup(self.dim("stop_reason"), "codigo", "sk_parada", "oee_sn", unique=True)

    def scrap_reason_keys(self) -> DataFrame:
        return code_lookup(self.dim("scrap_reason"), "codigo", "sk_refugo", unique=True)

    def employee_keys(self) -> DataFrame:
        return code_lookup(self.dim("employee"), "codigo", "sk_colaborador")

    def shift_keys(self) -> DataFrame:
        return code_lookup(self.dim("shift"), "codigo", "sk_turno", unique=True)

    def product_keys(self) -> DataFrame:
        return code_lookup(self.dim("product"), "codigo", "sk_produto", unique=True)

    def attribute_keys(self) -> DataFrame:
        return code_lookup(self.dim("attribute"), "codigo", "sk_atributos", unique=True)

    def cycle_step_keys(self) -> DataFrame:
        return code_lookup(self.dim("cycle_step"), "nome", "sk_microtempo")
