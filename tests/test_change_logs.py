from builders import envelope, log, write_tables
from pyspark.sql import functions as F

from plantstar.plans import facts as X
from plantstar.plans.context import Warehouse
from plantstar.plans.dimensions import load_dim_stop_reason
from plantstar.sources.cdc import current_state, envelopes, live_images, typed_live

T = "mes.plantdb.dbo.dw_shift"


def shift_log(spark):
    a1 = {"id": 1, "code": "T1", "description": "first"}
    a2 = {"id": 1, "code": "T1", "description": "FIRST"}
    return log(spark, T, [
        envelope("dw_shift", "c", None, a1, 10),
        envelope("dw_shift", "u", a1, a2, 11),
        envelope("dw_shift", "u", a1, a2, 11),      # redelivered copy of the update
        "{truncated",
        envelope("dw_shift", "d", a2, None, 12),
        None,                                        # tombstone after the delete
    ])


def test_after_images_keep_every_version(spark):
    env = envelopes(shift_log(spark), "id bigint, code string, description string", keep_invalid=True)
    rows = env.orderBy("kafka_offset").select("after.description").collect()
    assert [r[0] for r in rows] == ["first", "FIRST", "FIRST", None, None, None]


def test_current_state_drops_deleted_keys_but_live_image_survives(spark):
    lg = shift_log(spark)
    assert current_state(envelopes(lg, "id bigint")).count() == 0
    live = typed_live(live_images(lg), "dw_shift").collect()
    assert [(r.id, r.after.description) for r in live] == [(1, "FIRST")]


def test_stop_reason_needs_a_live_category(spark):
    cat = "mes_.plantdb.dbo.dw_category"
    stop = "mes.plantdb.dbo.dw_stop_record"
    lg = log(spark, cat, [envelope("dw_category", "r", None, {"id": 5, "description": "Setup"}, 1)]).unionByName(
        log(spark, stop, [
            envelope("dw_stop_record", "r", None, {"id": 1, "code": "1102", "description": "none scheduled",
                                                    "category_id": 5, "descontar_producao": "SIM"}, 2),
            envelope("dw_stop_record", "r", None, {"id": 2, "code": "1101", "description": "no category",
                                                    "category_id": None, "descontar_producao": "sim"}, 3),
        ], partition=1))
    rows = [tuple(r) for r in load_dim_stop_reason(lg).collect()]
    assert rows == [(1, "1102", 1, "none scheduled", None, "Setup", "S")]


def stop(order, unit, code, start, end):
    return {"ordem_producao": order, "unidade_producao": unit, "parada_codigo": code, "data_inicio": start,
            "data_fim": end}


def small_plant(spark, stops):
    unit = "mes.plantdb.dbo.dw_production_unit"
    cat = "mes_.plantdb.dbo.dw_category"
    reason = "mes.plantdb.dbo.dw_stop_record"
    changes = (log(spark, unit, [envelope("dw_production_unit", "r", None, {"id": i, "code": c, "name": c}, i)
                                 for i, c in [(1, "MQ1"), (2, "MQ2")]])
               .unionByName(log(spark, cat, [envelope("dw_category", "r", None, {"id": 9, "description": "c"}, 5)],
                                partition=1))
               .unionByName(log(spark, reason, [
                   envelope("dw_stop_record", "r", None, {"id": 1, "code": "1101", "category_id": 9,
                                                          "descontar_producao": "NAO"}, 6),
                   envelope("dw_stop_record", "r", None, {"id": 2, "code": "1102", "category_id": 9,
                                                          "descontar_producao": "SIM"}, 7)], partition=2)))
    feed = log(spark, "mes.shopfloor.paradas", stops)
    return Warehouse(spark, write_tables(spark, {"plant_changes": changes, "stop_feed": feed}))


def test_stop_fact_rejects_in_order_and_law(spark):
    wh = small_plant(spark, [
        stop("O1", "MQ1", "1101", "2024-01-01 08:00:00", "2024-01-01 08:01:30"),
        stop("O1", "MQ1", "1101", "2024-01-01 08:00:00", "2024-01-01 08:01:30"),  # same stop, resent
        stop(None, "MQ9", "9999", "x", None),
        stop("O2", "MQ9", "1101", "2024-01-01 08:00:00", None),
        stop("O3", "MQ9", "1101", "2024-01-01 08:00:00", "2024-01-01 09:00:00"),
        stop("O4", "MQ1", "9999", "2024-01-01 08:00:00", "2024-01-01 09:00:00"),
        "not json",
    ])
    fact = X.fact_stops(wh).collect()
    assert len(fact) == 1 and fact[0].tempo_perdido == 1.5 and fact[0].tempo_sem_programacao is None
    rejects = {r.kafka_offset: r.reason for r in X.stop_rejects(wh).collect()}
    assert rejects == {2: "null_order", 3: "bad_end", 4: "unknown_unit", 5: "unknown_reason", 6: "bad_message"}
    loaded = X.stops_checked(wh).where(F.col("reject").isNull()).count()
    assert loaded + len(rejects) == 7
