"""Sources and sinks: file round trips, quarantine, JDBC queries, cells, stop tallies."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from logweave.plans import clicks, directory, words
from logweave.sources import cells, files, jdbc, merged


def test_whole_files_and_lines_agree(spark, scratch):
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    texts = {"a.txt": "spark hive\n\nspark", "b.txt": "one line"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    with open(os.path.join(folder, "empty.txt"), "w"):
        pass
    got = {os.path.basename(r["path"]): r["content"] for r in files.read_files(spark, folder).collect()}
    assert got == texts
    lines = spark.createDataFrame([("a", 2, ""), ("a", 1, "x y"), ("a", 3, "z"), ("b", 1, "ß")],
                                  "path string, line_no bigint, value string")
    rows = {r["path"]: tuple(r)[1:] for r in files.lines_to_files(lines).collect()}
    assert rows == {"a": ("x y\n\nz", 3, 6), "b": ("ß", 1, 1)}


def test_csv_and_json_readers(spark, scratch):
    # Made-up people for the test.
    path = os.path.join(scratch, "people.csv")
    with open(path, "w") as f:
        f.write("name;age\nAnn;30\nBo;19\n")
    inferred = files.read_csv(spark, path, sep=";", header=True)
    assert dict(inferred.dtypes) == {"name": "string", "age": "int"}
    declared = files.read_csv(spark, path, sep=";", schema="name string, age string")
    assert declared.count() == 3
    # Made-up people for the test.
    jpath = os.path.join(scratch, "people.json")
    with open(jpath, "w") as f:
        f.write('{"name":"Ines"}\n{"name":"Tove","age":41}\n{"name":"Umar","age":7}\n')
    ages = [r["age"] for r in files.read_json(spark, jpath).orderBy("name").collect()]
    assert sorted(ages, key=lambda a: (a is not None, a)) == [None, 7, 41]


def test_word_counts_saved_as_pairs_round_trip(spark, scratch):
    lines = spark.createDataFrame([("plum pear plum",), ("fig, plum",), ("pear (x,1) quince",)], "value string")
    counts = words.count_words(lines)
    folder = words.save_word_counts(counts, os.path.join(scratch, "counts"), millis=1234)
    assert folder.endswith("-1234")
    back = {r["word"]: r["count"] for r in words.read_word_counts(spark, folder).collect()}
    assert back == {"plum": 3, "pear": 2, "fig,": 1, "(x,1)": 1, "quince": 1}


def test_top_words_ties_break_by_word(spark):
    lines = spark.createDataFrame([("oak elm oak ash",), ("elm yew ash",)], "value string")
    top = [tuple(r) for r in words.top_words(words.count_words(lines), 3).collect()]
    assert top == [("ash", 2), ("elm", 2), ("oak", 2)]


def test_stop_tokens_are_tallied_in_the_same_pass(spark):
    lines = spark.createDataFrame([("hive , hive, ! !! .",), ("# $ % spark",)], "value string")
    stop = spark.createDataFrame([(t,) for t in [",", ".", "!", "#", "$", "%"]], "token string")
    counts, seen = words.count_words_without_stop(lines, stop)
    got = {r["word"]: r["count"] for r in counts.collect()}
    assert got == {"hive": 1, "hive,": 1, "!!": 1, "spark": 1}
    assert seen.get == {"dropped": 6, "kept": 4}


def test_click_lines_with_spaces_or_bad_ranks_are_set_aside(spark):
    # Made-up click lines.
    raw = spark.createDataFrame([
        ("09:15:02\tu17\t[red+widget]\t3 1\texample.com/a",),
        ("  09:15:03\tu17\t[[Red]]\t+3 -1\texample.com/b \t",),
        ("09:15:04\tu17\t[red widget]\t3 1\texample.com/c",),
        ("09:15:05\tu17\t[x]\tx7 1\texample.com/d",),
        ("09:15:06\tu17\t[x]\t3\texample.com/e",)], "value string")
    kept = [tuple(r) for r in clicks.parse_clicks(raw).kept.collect()]
    assert kept == [("09:15:02", "u17", "red+widget", 3, 1, "example.com/a"),
                    ("09:15:03", "u17", "Red", 3, -1, "example.com/b")]


def test_jdbc_reads_a_join_evaluated_by_the_database(spark):
    url = jdbc.LOCAL_URL
    # Made-up employees and departments for the test.
    emp = spark.createDataFrame([(1001, "a"), (1002, "b"), (1003, "c"), (1004, "d")], "deptno int, name string")
    dept = spark.createDataFrame([(1001, "sales"), (1002, "ops")], "deptno int, dname string")
    jdbc.replace_jdbc(emp, url, "emp_test")
    jdbc.replace_jdbc(dept, url, "dept_test")
    inner = jdbc.read_jdbc(spark, url, query='SELECT e."name", d."dname" FROM emp_test e '
                                             'JOIN dept_test d ON e."deptno" = d."deptno"')
    assert inner.count() == 2
    left = directory.lookup(emp, dept.withColumnRenamed("deptno", "d"), "deptno", "d", "left",
                            {"dname": directory.UNKNOWN_DEPARTMENT}).collect()
    assert len(left) == 4 and sum(r["dname"] == directory.UNKNOWN_DEPARTMENT for r in left) == 2


def test_cells_round_trip_to_newest_values(spark, scratch):
    counts = spark.createDataFrame([("spark", 11), ("hive", 6)], "word string, count bigint")
    store = os.path.join(scratch, "cells")
    cells.append_cells(words.word_count_cells_of(counts, version=1), store)
    newer = spark.createDataFrame([("spark", 12)], "word string, count bigint")
    cells.append_cells(words.word_count_cells_of(newer, version=2), store)
    current = {r["row_key"]: (r["value"], r["version"])
               for r in cells.latest_cells(spark.read.parquet(store)).collect()}
    assert current == {"spark": ("12", 2), "hive": ("6", 1)}


def test_compacted_cells_read_the_same(spark, scratch):
    store = os.path.join(scratch, "cells")
    rows = [(f"row{i % 7}", "info", "count", None if i % 5 == 0 else str(i), i // 7) for i in range(60)]

    def append(part):
        cells.append_cells(spark.createDataFrame(part, cells.CELL_SCHEMA).repartition(4), store)

    def held():
        df = cells.read_cells(spark, store)
        return sorted(map(str, df.collect())), sorted(map(str, cells.latest_cells(df).collect())), len(df.inputFiles())

    assert held() == ([], [], 0)
    append(rows[:40])
    append(rows[20:50])
    everything, newest, files_before = held()
    cells.compact_cells(spark, store)
    compacted, newest_after, files_after = held()
    assert len(everything) == 70 and sorted(set(everything)) == compacted and newest_after == newest
    assert files_after < files_before
    # A second run has nothing to do; cells appended later are read beside the merged ones, then merged too.
    cells.compact_cells(spark, store)
    assert len(os.listdir(f"{store}/_merged")) == 1
    append(rows[45:])
    assert len(held()[0]) == 65 and len(set(held()[0])) == 60
    cells.compact_cells(spark, store)
    assert len(held()[0]) == 60
    # Nothing that is listed as merged is needed any more.
    unused = merged.merged_files(spark, store)
    moved = os.path.join(scratch, "aside")
    os.makedirs(moved)
    for f in unused:
        os.rename(f, os.path.join(moved, os.path.basename(f)))
    assert len(held()[0]) == 60 and merged.merged_files(spark, store) == []


def test_compaction_shuffles_once(spark):
    df = spark.createDataFrame([], cells.CELL_SCHEMA)
    assert cells._sorted_once(df)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_generic_delimited_parser(spark):
    from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

    from logweave.operators.records import parse_records
    schema = StructType([StructField("name", StringType()), StructField("n", IntegerType()),
                         StructField("x", DoubleType()), StructField("t", LongType())])
    raw = spark.createDataFrame([(1, "a|1|2.5|10"), (2, " b|-2|1e3|11|| "), (3, "c|1.0|2|3"),
                                 (4, "d|1|2"), (5, None), (6, "|3|.5|-4")], "id int, value string")
    parsed = parse_records(raw, r"\|", schema, keep=("id",))
    assert [tuple(r) for r in parsed.kept.orderBy("id").collect()] == [
        (1, "a", 1, 2.5, 10), (2, "b", -2, 1000.0, 11), (6, "", 3, 0.5, -4)]
    assert sorted((r["raw"] or "") for r in parsed.rejected.collect()) == ["c|1.0|2|3", "d|1|2"]


def test_catalog_tables_and_partition_resizing(spark, scratch):
    df = spark.range(40).withColumn("k", F.col("id") % 4)
    df.write.mode("overwrite").saveAsTable("numbers_for_test")
    assert files.read_table(spark, "numbers_for_test").count() == 40
    assert files.resize(df.repartition(8), 2).rdd.getNumPartitions() == 2
    assert files.resize(df.coalesce(1), 6).rdd.getNumPartitions() == 6
    keyed = files.resize(df, 3, by=["k"])
    assert keyed.rdd.getNumPartitions() == 3


def test_console_sink_runs_to_completion(spark, scratch):
    from logweave.streaming.runner import run_available
    from logweave.streaming.sinks import to_console
    from logweave.streaming.sources import parquet_stream
    source = os.path.join(scratch, "lines")
    spark.createDataFrame([("a b",)], "value string").write.parquet(source)
    stream = parquet_stream(spark, source)
    run_available(stream, "append", os.path.join(scratch, "cp"), writer=to_console(stream, rows=5))


def test_jdbc_partitioned_read_and_single_file_csv(spark, scratch):
    url = jdbc.LOCAL_URL
    numbers = spark.range(0, 1000).withColumn("v", F.col("id") * 3)
    jdbc.replace_jdbc(numbers, url, "numbers_partitioned")
    parallel = jdbc.read_jdbc(spark, url, "numbers_partitioned", partition_column="id",
                              lower_bound=0, upper_bound=1000, num_partitions=4)
    assert parallel.rdd.getNumPartitions() == 4
    assert parallel.agg(F.sum("v")).first()[0] == 3 * 999 * 1000 // 2
    folder = files.write_csv(numbers.repartition(5), os.path.join(scratch, "report"), single_file=True)
    parts = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(parts) == 1
    back = spark.read.option("header", True).csv(folder)
    assert back.columns == ["id", "v"] and back.count() == 1000


def test_csv_keeps_white_space(spark, scratch):
    table = spark.createDataFrame([(" 12 ",)], "id string")
    assert files.read_csv(spark, files.write_csv(table, os.path.join(scratch, "c")), header=True, schema="id string") \
        .first()["id"] == " 12 "
