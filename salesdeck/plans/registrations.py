"""Customers registered more than once: finding them, and merging them into one master record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.operators.components import linked_groups
from salesdeck.sources.tables import Sources


def phone_number(phone: str) -> Column:
    """The last ten digits of a telephone number, or NULL if it has fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def mail_address(email: str) -> Column:
    r"""An e-mail address in lower case without white space around it, or NULL if it has no plausible form."""
    address = F.lower(F.regexp_replace(email, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.when(F.rlike(address, F.lit(r"^[^@\s\p{Z}]+@[^@\s\p{Z}]+\z")), address)


def customer_groups(src: Sources) -> DataFrame:
    """``(idcliente, idgrupo)`` of customers that share a telephone or e-mail with another one, directly or through others.

    ``idgrupo`` is the lowest id of the group. All customers of one telephone are linked to the lowest of them, so a
    number that very many share gives as many links, not pairs.
    """
    ways = F.array(F.concat(F.lit("t"), phone_number("telefono")), F.concat(F.lit("e"), mail_address("email")))
    used = src.clientes_full.select("id", F.explode(F.array_compact(ways)).alias("way"))
    lowest = used.groupBy("way").agg(F.min("id").alias("b"), F.max("id").alias("top")).where("b < top").drop("top")
    links = used.join(lowest, "way").select(F.col("id").alias("a"), "b")
    return linked_groups(links).select(F.col("id").alias("idcliente"), F.col("grupo").alias("idgrupo"))


def duplicate_customers(src: Sources) -> DataFrame:
    """Every customer that is registered more than once, with its group and how many customers that has."""
    groups = customer_groups(src)
    sizes = groups.groupBy("idgrupo").agg(F.count(F.lit(1)).alias("clientes"))
    return groups.join(sizes, "idgrupo").select("idcliente", "idgrupo", "clientes")


def master_ids(src: Sources) -> DataFrame:
    """``(idcliente, idmaestro)`` for every customer: the lowest id of its group, or its own."""
    customers = src.clientes_full.select(F.col("id").alias("idcliente"))
    return customers.join(customer_groups(src), "idcliente", "left").select("idcliente", F.coalesce("idgrupo", "idcliente").alias("idmaestro"))


def customer_master(src: Sources, masters: DataFrame) -> DataFrame:
    """One record per group of customers: current contact data and their joint history, paid or not, of all dates.

    ``masters`` has the ``idmaestro`` of every customer. Contact data come from the customer who joined last (by lowest id
    if several did); telephone and e-mail from the last one that has a valid one. Sales and tickets are added up per
    customer first, so a customer with very many costs one row in the joins.
    """
    joined = F.struct(F.datediff(F.lit("1970-01-01"), "fecha_ingreso").isNull(), -F.unix_date("fecha_ingreso"), "id")
    latest = lambda value, when=None: F.min_by(value, joined if when is None else F.when(when, joined))
    orders = src.ventas.groupBy(F.col("idcliente_full").alias("id")).agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("total").alias("ventas"), F.min("fecha_venta").alias("first"), F.max("fecha_venta").alias("last")
    )
    tickets = src.ventas_menudeo.groupBy(F.col("idcliente_full").alias("id")).agg(F.count(F.lit(1)).alias("tickets"))
    people = src.clientes_full.join(masters, F.col("id") == F.col("idcliente")).join(orders, "id", "left").join(tickets, "id", "left")
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return people.groupBy("idmaestro").agg(
        F.count(F.lit(1)).alias("registros"),
        latest("nombre").alias("nombre"),
        latest("apellidos").alias("apellidos"),
        latest("telefono", phone_number("telefono").isNotNull()).alias("telefono"),
        latest("email", mail_address("email").isNotNull()).alias("email"),
        count("pedidos"),
        F.coalesce(F.sum("ventas"), F.lit(0)).cast("decimal(28,2)").alias("ventas"),
        F.to_date(F.min("first")).alias("primera_compra"),
        F.to_date(F.max("last")).alias("ultima_compra"),
        count("tickets"),
    )
