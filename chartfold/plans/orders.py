"""Apply the nesting operators to a second schema: customers, orders and line items."""

from pyspark.sql import DataFrame, SparkSession

from chartfold.operators.nesting import nest
from chartfold.operators.tree import Field, Node
from chartfold.plans.collection import arrays_as_json
from chartfold.sources.files import Source, read_tables

LINES = Node(
    name="lines",
    table="lineitem",
    link="l_orderkey",
    fields=(
        Field("lineNumber", "l_linenumber"),
        Field("partId", "l_partkey"),
        Field("supplierId", "l_suppkey"),
        Field("returnFlag", "l_returnflag"),
        Field("shipTime", "l_shipdate"),
    ),
)
ORDERS = Node(
    name="orders",
    table="orders",
    link="o_custkey",
    key="o_orderkey",
    fields=(
        Field("orderId", "o_orderkey"),
        Field("status", "o_orderstatus"),
        Field("orderTime", "o_orderdate"),
    ),
    children=(LINES,),
)
CUSTOMERS = Node(
    name="customers",
    table="customer",
    key="c_custkey",
    fields=(Field("customerId", "c_custkey"), Field("name", "c_name")),
    children=(ORDERS,),
)


def customer_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Nest each customer's orders and line items using only the ``CUSTOMERS`` tree definition."""
    tables = read_tables(spark, source, CUSTOMERS.tables)
    return arrays_as_json(CUSTOMERS, nest(CUSTOMERS, tables))
