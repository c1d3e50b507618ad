"""Queries over the ``staff`` table. A root is an employee without a manager."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import hierarchy
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.tables import load_table


def staff_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every employee with their manager's name, or null if there is none."""
    staff = load_table(spark, data_dir, "staff")
    managers = staff.selectExpr("emp_id AS manager_id", "name AS manager_name")
    joined = lookup(staff, managers, "manager_id")
    return joined.selectExpr("emp_id", "name AS employee_name", "manager_name")


def staff_direct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct reports for each non-null ``manager_id``."""
    subordinates = load_table(spark, data_dir, "staff").where("manager_id IS NOT NULL")
    return subordinates.groupBy("manager_id").agg(F.expr("count(*) AS direct_reports"))


def org_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's depth in the hierarchy and the path of names from their root."""
    staff = load_table(spark, data_dir, "staff")
    paths = hierarchy.compute_root_paths(staff, "emp_id", "manager_id", "name")
    return paths.withColumnRenamed("path", "name_path")


def org_unreached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who are unreachable from any root, along with the cause."""
    unreachable = hierarchy.find_unreachable_nodes(
        load_table(spark, data_dir, "staff"), "emp_id", "manager_id"
    )
    return unreachable.replace("missing_parent", "missing_manager", "cause")


def org_team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each employee's direct reports and their total reports at any depth."""
    sizes = hierarchy.compute_subtree_sizes(
        load_table(spark, data_dir, "staff"), "emp_id", "manager_id"
    )
    return sizes.toDF("emp_id", "direct_reports", "team_size")
