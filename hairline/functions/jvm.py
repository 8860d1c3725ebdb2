"""Support for Java functions, for processing that must stay in the JVM.

The Java sources are in the same directory as this module. They are compiled on first use by Janino,
which ships with Spark, so there is nothing to build or install.
"""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Sequence
from importlib import resources

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from hairline.runtime import get_jvm_class
from hairline.sources.files import Location

_ISOLATION_SETTING = "spark.sql.artifact.isolation.enabled"


def _to_java_array(element_class: str, elements: Sequence) -> JavaArray:
    array = SparkContext._gateway.new_array(get_jvm_class(element_class), len(elements))
    for index, element in enumerate(elements):
        array[index] = element
    return array


def call_udf(
    name: str, java_func: JavaObject, result_type: str, col1: Column, col2: Column
) -> Column:
    """Apply a Java UDF2. Uses reflection because Py4J picks the udf(Object, DataType) overload on some JVMs."""
    data_type_cls = get_jvm_class("org.apache.spark.sql.types.DataType")
    param_types = [
        get_jvm_class("org.apache.spark.sql.api.java.UDF2")._java_lang_class,
        data_type_cls._java_lang_class,
    ]
    functions_cls = get_jvm_class("org.apache.spark.sql.functions")._java_lang_class
    udf_method = functions_cls.getMethod(
        "udf", _to_java_array("java.lang.Class", param_types)
    )
    udf = udf_method.invoke(
        None,
        _to_java_array(
            "java.lang.Object", [java_func, data_type_cls.fromDDL(result_type)]
        ),
    )
    return Column(
        udf.withName(name).apply(
            get_jvm_class("PythonUtils").toSeq([col1._jc, col2._jc])
        )
    )


def flat_map(df: DataFrame, java_func: JavaObject, schema: str) -> DataFrame:
    """Apply a Java FlatMapFunction that maps each row to zero or more rows."""
    java_schema = get_jvm_class("org.apache.spark.sql.types.StructType").fromDDL(schema)
    mapped_jdf = df._jdf.flatMap(
        java_func, get_jvm_class("org.apache.spark.sql.Encoders").row(java_schema)
    )
    return DataFrame(mapped_jdf, df.sparkSession)


def _build_jar(compiler: JavaObject) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for class_name, bytecode in sorted(compiler.getBytecodes().items()):
            archive.writestr(
                zipfile.ZipInfo(class_name.replace(".", "/") + ".class"),
                bytes(bytecode),
            )
    return buffer.getvalue()


class JavaSource:
    """The Java class hairline.NAME, compiled from NAME.java and distributed to executors once per SparkContext."""

    def __init__(self, name: str):
        self._name = name
        self._installed: dict[SparkContext, tuple[JavaObject, bytes]] = {}
        self._lock = threading.Lock()

    def instance(self) -> JavaObject:
        spark = SparkSession.active()
        with self._lock:
            if spark.sparkContext not in self._installed:
                self._installed[spark.sparkContext] = self._install(spark)
            compiled_class, jar_bytes = self._installed[spark.sparkContext]
            # With artifact isolation, a session that has its own JARs can't see those added to the SparkContext.
            if spark.conf.get(_ISOLATION_SETTING) == "true":
                spark._jsparkSession.addArtifact(
                    jar_bytes, f"hairline-session-{self._name}.jar"
                )
        return compiled_class.newInstance()

    def _install(self, spark: SparkSession) -> tuple[JavaObject, bytes]:
        """Compile the class and add its JAR. The JAR is added last, so a failure leaves the SparkContext unchanged."""
        compiler = get_jvm_class("org.codehaus.janino.SimpleCompiler")()
        compiler.cook(
            resources.files(__package__)
            .joinpath(f"{self._name}.java")
            .read_text(encoding="utf-8")
        )
        compiled_class = compiler.getClassLoader().loadClass(f"hairline.{self._name}")
        # Executors that start later fetch every JAR ever added, so the file must outlive any session.
        jar_bytes = _build_jar(compiler)
        jar_file = (
            Location.until_exit(spark, "functions") / f"hairline-{self._name}.jar"
        )
        jar_file.write(jar_bytes)
        spark._jsc.addJar(jar_file.address())
        return compiled_class, jar_bytes
