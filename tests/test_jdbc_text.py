from plantstar.sinks.jdbc import merge_statement
from plantstar.sources.jdbc import read_by_keys


def test_merge_statement_updates_and_inserts():
    sql = merge_statement("dbo.Dim_Colaborador", "stg.colab", "codigo", ["nome", "status"])
    assert sql.startswith("MERGE INTO dbo.Dim_Colaborador AS t USING stg.colab AS s ON t.[codigo] = s.[codigo]")
    assert "WHEN MATCHED THEN UPDATE SET t.[nome] = s.[nome], t.[status] = s.[status]" in sql
    assert "INSERT ([codigo], [nome], [status]) VALUES (s.[codigo], s.[nome], s.[status]);" in sql


def test_keyed_update_never_inserts():
    sql = merge_statement("dbo.T", "stg.T", "re", ["nome"], insert=False, target_key="codigo")
    assert "ON t.[codigo] = s.[re]" in sql and "INSERT" not in sql


def test_read_by_keys_semi_join(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "sk int, codigo string")
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "codigo string")
    assert sorted(r.sk for r in read_by_keys(t, keys, "codigo").collect()) == [1, 3]
