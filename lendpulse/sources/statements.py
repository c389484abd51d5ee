"""Parse user-supplied Spark SQL queries, find the tables they reference and run them against DataFrames."""

from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendpulse.functions.times import timestamp_ntz_literal


def _as_parameter(value: Any) -> Any:
    """Convert naive datetimes to TIMESTAMP_NTZ literals, so Spark does not apply the driver's time zone."""
    return (
        timestamp_ntz_literal(value)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


def _scala_seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


class Statement:
    """A single query with values for its `:name` markers. Anything else, such as a command, raises `ParseException`."""

    def __init__(
        self,
        spark: SparkSession,
        text: str,
        parameters: Mapping[str, Any] | None = None,
    ):
        self._spark = spark
        self._values = {
            name: _as_parameter(value) for name, value in (parameters or {}).items()
        }
        self._parser = spark._jsparkSession.sessionState().sqlParser()
        self._bindings = self._bound()
        self._plan = self._parsed(text)
        self._subquery = self._in_parentheses(text)

    def tables(self) -> set[str]:
        """Return the lowercase names of the tables referenced in the parsed logical plan.

        A common table expression (CTE) shadows a table of the same name only where it is in scope.
        """
        table_names = set()
        stack = [(self._plan, frozenset())]
        while stack:
            node, ctes_in_scope = stack.pop()
            node_type = node.nodeName()
            for inner_child in _scala_seq_to_list(node.innerChildren()):
                new_ctes = (
                    {inner_child.alias().lower()}
                    if node_type == "UnresolvedWith"
                    else set()
                )
                stack.append(
                    (
                        inner_child,
                        (
                            ctes_in_scope | new_ctes
                            if new_ctes and node.allowRecursion()
                            else ctes_in_scope
                        ),
                    )
                )
                ctes_in_scope |= new_ctes
            stack += [
                (child, ctes_in_scope) for child in _scala_seq_to_list(node.children())
            ]
            if node_type == "UnresolvedRelation":
                table_names |= {
                    node.multipartIdentifier().mkString(".").lower()
                } - ctes_in_scope
            elif node_type == "PlanWithUnresolvedIdentifier":
                table_names |= {
                    self._computed_name(node.identifierExpr()).lower()
                } - ctes_in_scope
        return table_names

    def run_on(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Run the query with `tables` exposed as CTEs, so the session's temporary views are unaffected."""
        if not tables:
            return self._spark.sql(self._subquery, args=self._values)
        cte_definitions = ", ".join(
            f"`{name}` AS (SELECT * FROM {{{name}_rows}})" for name in tables
        )
        text = f"WITH {cte_definitions} " + self._subquery.replace("{", "{{").replace(
            "}", "}}"
        )
        return self._spark.sql(
            text,
            args=self._values,
            **{f"{name}_rows": df for name, df in tables.items()},
        )

    def _bound(self) -> JavaObject:
        """Build the parameter context that the parser needs for markers such as the one in `INTERVAL :days DAY`."""
        session = self._spark._jsparkSession
        jvm = self._spark.sparkContext._jvm
        param_exprs = {
            name: session.expression(lit(value)._jc)
            for name, value in self._values.items()
        }
        literals = session.resolveAndValidateParameters(
            jvm.PythonUtils.toScalaMap(param_exprs)
        )
        return jvm.org.apache.spark.sql.catalyst.parser.NamedParameterContext(literals)

    def _parsed(self, text: str) -> JavaObject:
        return self._parser.parsePlanWithParameters(text, self._bindings)

    def _in_parentheses(self, text: str) -> str:
        """Wrap `text` as a subquery, stripping any trailing semicolon and the comments after it so that it parses.

        Only queries are valid inside parentheses, so this also rejects commands.
        """
        end_offsets = [
            len(text),
            *(index for index in reversed(range(len(text))) if text[index] == ";"),
        ]
        *candidates, last_candidate = (f"(\n{text[:end]}\n)" for end in end_offsets)
        for candidate in candidates:
            with suppress(ParseException):
                self._parsed(candidate)
                return candidate
        self._parsed(last_candidate)
        return last_candidate

    def _computed_name(self, expression: JavaObject) -> str:
        """Evaluate the expression inside `IDENTIFIER(...)` and return the resulting name."""
        name = self._spark.sql(f"SELECT string({expression.sql()})").first()[0]
        return self._parser.parseMultipartIdentifier(name or "").mkString(".")
