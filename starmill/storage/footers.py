"""Read statistics from Parquet footers without scanning rows."""

from contextlib import closing

from pyspark.sql import DataFrame

from starmill.session import map_concurrently

PARQUET_STATISTICS_OPTIONS = {"parquet.column.statistics.enabled": "true"}


def read_row_group_stats(
    parquet_df: DataFrame, n_columns: int
) -> list[tuple[int, ...]]:
    """Return the minimums of the first `n_columns` columns and the row count for each row group.

    `parquet_df` must be an entire table written with `PARQUET_STATISTICS_OPTIONS`, and those
    columns must be integers.
    """
    spark = parquet_df.sparkSession
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    parquet = spark._jvm.org.apache.parquet
    reader = parquet.hadoop.ParquetFileReader
    options = parquet.HadoopReadOptions
    input_file = parquet.hadoop.util.HadoopInputFile
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    to_uri = spark._jvm.java.net.URI

    def extract_stats(row_group) -> tuple[int, ...]:
        columns = row_group.getColumns()
        min_values = (columns.get(i).getStatistics().getMin() for i in range(n_columns))
        return (*min_values, row_group.getRowCount())

    def read_file_stats(uri: str) -> list[tuple[int, ...]]:
        path = to_path(to_uri(uri))
        source = input_file.fromPath(path, hadoop_conf)
        with closing(
            reader.open(source, options.builder(hadoop_conf, path).build())
        ) as file:
            row_groups = file.getRowGroups()
            return [extract_stats(row_groups.get(i)) for i in range(len(row_groups))]

    stats_per_file = map_concurrently(spark, read_file_stats, parquet_df.inputFiles())
    return [stats for file_stats in stats_per_file for stats in file_stats]
