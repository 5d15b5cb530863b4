"""What a JDBC append asks of Spark's writer, without a database."""

from types import SimpleNamespace
from unittest.mock import MagicMock

from streamhealth.sinks.writers import JdbcTarget, append_jdbc


def test_append_names_table_mode_batch_size_and_connections():
    writer = MagicMock()
    writer.mode.return_value = writer.option.return_value = writer
    target = JdbcTarget("jdbc:made-up:target", {"user": "loader"}, batchsize=500, num_partitions=4)
    append_jdbc(SimpleNamespace(write=writer), target, "facts")
    writer.mode.assert_called_once_with("append")
    assert dict(call.args for call in writer.option.call_args_list) == {"batchsize": 500, "numPartitions": 4}
    writer.jdbc.assert_called_once_with("jdbc:made-up:target", "facts", properties={"user": "loader"})
