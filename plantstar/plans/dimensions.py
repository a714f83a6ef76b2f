"""Dimension builds from the master-data change logs.

Every dimension reads the last live image of each source row (a later delete
does not remove a member: the warehouse never deletes), maps it to warehouse
names, keeps one member per business code and numbers members with surrogate
keys. "Latest" always means the highest ``(commit_lsn, event_serial_no,
kafka_offset)``; every "one row per key" step is a partial aggregation, so a
code with many versions never sits whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstar.functions.documents import (decode_base64_text, decoded_orders, explode_components, explode_orders,
                                           parse_order_array)
from plantstar.functions.text import (classify_by_pattern, counts_against_oee, employee_status, fold_description,
                                      prefix_label, trailing_digits)
from plantstar.operators.keys import key_members
from plantstar.operators.merge import upsert_scd1
from plantstar.sources.cdc import VERSION_ORDER, live_images, typed_live


def live_members(changes: DataFrame, table: str) -> DataFrame:
    """``id``, version columns and ``after`` of the last live image per id.

    ``changes`` is a change log or its :func:`live_images` (what a warehouse
    run computes once and shares between dimensions).
    """
    live = changes if "value" in changes.columns and "table" in changes.columns else live_images(changes)
    return typed_live(live, table)


def latest_per(df: DataFrame, keys: list[str] | str, values: list[str], order: list[str | Column] | None = None,
               ) -> DataFrame:
    """One row per ``keys``: the row with the highest ``order`` (default: version order).

    Ties on the order are broken by the largest ``values``. A partial
    aggregation (``max`` of a struct), safe with hot keys.
    """
    keys = [keys] if isinstance(keys, str) else keys
    order = list(order) if order is not None else list(VERSION_ORDER)
    ordered = [F.col(o).alias(f"_o{i}") if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ordered, *[F.col(v) for v in values])).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_b." + v).alias(v) for v in values],
                                              *[F.col(f"_b._o{i}").alias(o) for i, o in enumerate(order)
                                                if isinstance(o, str)])


# Employee ------------------------------------------------------------------

EMPLOYEE_COLUMNS = ["sk_colaborador", "codigo", "nome", "natural_key", "status"]


def employee_source(plant_changes: DataFrame) -> DataFrame:
    """Employee members from the change log, one per non-null ``codigo`` (latest wins)."""
    live = live_members(plant_changes, "dw_employee")
    rows = live.select(
        F.col("after.re").alias("codigo"), F.col("after.name").alias("nome"),
        F.col("after.id").alias("natural_key"), employee_status(F.col("after.active")).alias("status"),
        *VERSION_ORDER,
    ).where(F.col("codigo").isNotNull())
    return latest_per(rows, "codigo", ["nome", "natural_key", "status"]).select("codigo", "nome", "natural_key",
                                                                               "status")


def load_dim_employee(plant_changes: DataFrame, employee_dim: DataFrame) -> DataFrame:
    """Type 1 merge of the employee log into the existing dimension; keys never change."""
    src = employee_source(plant_changes)
    target = employee_dim.select(*EMPLOYEE_COLUMNS)
    return upsert_scd1(target, src, "codigo", "sk_colaborador", ["nome", "natural_key", "status"])


# Simple code dimensions ----------------------------------------------------

def load_dim_shift(plant_changes: DataFrame) -> DataFrame:
    live = live_members(plant_changes, "dw_shift")
    rows = live.select(
        F.col("after.code").alias("codigo"), F.col("after.id").alias("natural_key"),
        F.col("after.description").alias("descricao"), F.col("after.hour_begin").alias("hora_inicio"),
        F.col("after.hour_end").alias("hora_fim"), F.col("after.journey").alias("jornada"), *VERSION_ORDER,
    ).where(F.col("codigo").isNotNull())
    members = latest_per(rows, "codigo", ["natural_key", "descricao", "hora_inicio", "hora_fim", "jornada"])
    return key_members(members, "codigo", "sk_turno").select(
        "sk_turno", "codigo", "natural_key", "descricao", "hora_inicio", "hora_fim", "jornada")


def load_dim_production_unit(plant_changes: DataFrame) -> DataFrame:
    live = live_members(plant_changes, "dw_production_unit")
    rows = live.select(
        F.col("after.code").alias("codigo"), F.col("after.id").alias("natural_key"),
        F.col("after.name").alias("nome"), F.col("after.production_unit_id_parent").alias("unidade_pai"),
        *VERSION_ORDER,
    ).where(F.col("codigo").isNotNull())
    members = latest_per(rows, "codigo", ["natural_key", "nome", "unidade_pai"])
    return key_members(members, "codigo", "sk_unidade_producao").select(
        "sk_unidade_producao", "codigo", "natural_key", "nome", "unidade_pai")


def load_dim_scrap_reason(plant_changes: DataFrame) -> DataFrame:
    live = live_members(plant_changes, "dw_loss_record")
    rows = live.select(F.col("after.code").alias("codigo"), F.col("after.description").alias("nome"),
                       *VERSION_ORDER).where(F.col("codigo").isNotNull())
    # Ties on the commit position go to the smallest name (NULLs last).
    per_pos = rows.groupBy("codigo", *VERSION_ORDER).agg(F.min("nome").alias("nome"))
    chosen = latest_per(per_pos, "codigo", ["nome"])
    return key_members(chosen, "codigo", "sk_refugo").select("sk_refugo", "codigo", "nome")


def load_dim_stop_reason(plant_changes: DataFrame) -> DataFrame:
    reasons = live_members(plant_changes, "dw_stop_record")
    cats = live_members(plant_changes, "dw_category").select(
        F.col("id").alias("_cat_id"), F.col("after.description").alias("categoria"))
    rows = (reasons.join(cats, reasons["after.category_id"] == cats["_cat_id"], "inner")
            .select(F.col("after.code").alias("codigo"), F.col("after.id").alias("natural_key"),
                    F.col("after.description").alias("nome"), F.col("after.pnp_pp").alias("tipo"),
                    "categoria", counts_against_oee(F.col("after.descontar_producao")).alias("oee_sn"),
                    *VERSION_ORDER)
            .where(F.col("codigo").isNotNull()))
    members = latest_per(rows, "codigo", ["natural_key", "nome", "tipo", "categoria", "oee_sn"])
    return key_members(members, "codigo", "sk_parada").select(
        "sk_parada", "codigo", "natural_key", "nome", "tipo", "categoria", "oee_sn")


def load_dim_cycle_step(plant_changes: DataFrame, group_id: int = 1) -> DataFrame:
    """Attributes of the cycle-step group (when that group exists): codigo = id, nome = title."""
    attrs = live_members(plant_changes, "dw_attribute")
    groups = live_members(plant_changes, "dw_attribute_group").where(F.col("id") == group_id).select(
        F.col("id").alias("_gid"))
    members = (attrs.where(F.col("after.attribute_group_id") == group_id)
               .join(groups, attrs["after.attribute_group_id"] == groups["_gid"], "left_semi")
               .select(F.col("id").alias("codigo"), F.col("after.title").alias("nome"))
               .where(F.col("codigo").isNotNull()))
    return key_members(members, "codigo", "sk_microtempo").select("sk_microtempo", "codigo", "nome")


def load_dim_attribute(plant_changes: DataFrame) -> DataFrame:
    live = live_members(plant_changes, "dw_attribute")
    rows = live.select(
        fold_description(F.col("after.description")).alias("codigo"),
        fold_description(F.col("after.attribute")).alias("nome"),
        classify_by_pattern(F.col("after.attribute")).alias("classe"),
        F.lit("processo").alias("tipo_atributo"),
        *VERSION_ORDER, (-F.col("id")).alias("_neg_id"),
    )
    order = [*VERSION_ORDER, "_neg_id"]
    per_nome = latest_per(rows, "nome", ["codigo", "classe", "tipo_atributo"], order)
    per_codigo = latest_per(per_nome, "codigo", ["nome", "classe", "tipo_atributo"], order)
    members = per_codigo.where(F.col("codigo").isNotNull())
    return key_members(members, "codigo", "sk_atributos").select(
        "sk_atributos", "codigo", "nome", "classe", "tipo_atributo")


# Order documents -----------------------------------------------------------

def queue_rows(queue_changes: DataFrame) -> DataFrame:
    """Last live image per queue id with its decoded order array (``orders`` NULL when unreadable)."""
    live = live_members(queue_changes, "dw_integration_queue")
    rows = live.select("id", *VERSION_ORDER, F.col("after.data").alias("data"))
    return decoded_orders(rows)


def queue_rejects(queue_changes: DataFrame) -> DataFrame:
    """Queue rows whose document cannot be read, with the first reason, so that the sender can repeat them."""
    live = live_members(queue_changes, "dw_integration_queue").select(F.col("id").alias("queue_id"), "after.*")
    raw = F.try_to_binary(F.regexp_replace("data", r"\s+", ""), F.lit("base64"))
    text = decode_base64_text("data")
    reason = (F.when(F.col("data").isNull(), "null_data").when(raw.isNull(), "bad_base64")
              .when(text.isNull(), "bad_utf8").when(parse_order_array(text).isNull(), "not_an_array"))
    return (live.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("queue_id", "reason", "unique_key", "status", "date_insert"))


def queue_components(queue_changes: DataFrame) -> DataFrame:
    q = queue_rows(queue_changes).where(F.col("orders").isNotNull())
    keep = ["id", *VERSION_ORDER]
    return explode_components(explode_orders(q, keep), keep + ["order_pos"])


def load_dim_raw_material(queue_changes: DataFrame) -> DataFrame:
    comps = (queue_components(queue_changes)
             .select(trailing_digits("componente").alias("codigo"), F.col("denominacao").alias("nome"),
                     *VERSION_ORDER)
             .where(F.col("codigo").isNotNull() & (F.col("codigo") != "")))
    # Smallest name (NULLs last) within one queue row, then the latest queue row per code.
    per_row = comps.groupBy("codigo", *VERSION_ORDER).agg(F.min("nome").alias("nome"))
    members = latest_per(per_row, "codigo", ["nome"])
    return key_members(members, "codigo", "sk_materia_prima").select("sk_materia_prima", "codigo", "nome")


PRODUCT_KEY_ATTRIBUTES = ("productKey", "productKey_str")
PRODUCT_DESCRIPTION_ATTRIBUTES = ("productDescription", "productDescription_str")


def product_candidates(queue_changes: DataFrame, plant_changes: DataFrame) -> DataFrame:
    """(codigo, descricao) pairs of both sources with ``source`` (1 = attribute values, 0 = orders).

    Orders give ``codigo`` = trailing digits of ``rgMaterial`` without leading
    zeros; attribute-value groups (one ``record_access_key``) keep the key
    value's zeros.
    """
    q = queue_rows(queue_changes).where(F.col("orders").isNotNull())
    orders = explode_orders(q, ["id", *VERSION_ORDER]).select(
        trailing_digits(F.col("order.rgMaterial")).alias("codigo"),
        F.col("order.descricaoProduto").alias("descricao"), F.lit(0).alias("source"), *VERSION_ORDER)
    attrs = live_members(plant_changes, "dw_attribute").select(
        F.col("id").alias("_attr_id"), F.col("after.attribute").alias("_attr_name"))
    values = live_members(plant_changes, "dw_attribute_values").select(
        F.col("after.attribute_id").alias("_attr_id"), F.col("after.record_access_key").alias("rak"),
        F.col("after.value_string").alias("value_string"), *VERSION_ORDER)
    names = list(PRODUCT_KEY_ATTRIBUTES + PRODUCT_DESCRIPTION_ATTRIBUTES)
    tagged = values.join(attrs.where(F.col("_attr_name").isin(names)), "_attr_id", "inner")
    is_key = F.col("_attr_name").isin(list(PRODUCT_KEY_ATTRIBUTES))
    groups = (tagged.groupBy("rak").agg(
        F.max(F.when(is_key, F.struct(*VERSION_ORDER, "value_string"))).alias("_k"),
        F.max(F.when(~is_key, F.struct(*VERSION_ORDER, "value_string"))).alias("_d"))
        .where(F.col("_k").isNotNull()))
    from_values = groups.select(
        F.col("_k.value_string").alias("codigo"), F.col("_d.value_string").alias("descricao"),
        F.lit(1).alias("source"), *[F.col("_k." + c).alias(c) for c in VERSION_ORDER])
    return orders.unionByName(from_values)


def load_dim_product(queue_changes: DataFrame, plant_changes: DataFrame) -> DataFrame:
    cand = product_candidates(queue_changes, plant_changes).where(F.col("codigo").isNotNull())
    per_pos = cand.groupBy("codigo", "source", *VERSION_ORDER).agg(F.min("descricao").alias("descricao"))
    members = latest_per(per_pos, "codigo", ["descricao"], ["source", *VERSION_ORDER])
    keyed = key_members(members, "codigo", "sk_produto")
    return keyed.select("sk_produto", "codigo", prefix_label("codigo").alias("nome"), "descricao")
