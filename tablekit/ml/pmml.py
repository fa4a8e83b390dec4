"""Score tables with PMML tree models, compiled into one Spark column expression.

The model document is read once on the driver (it is a few kilobytes, independent of the
data) and turned into nested ``CASE WHEN`` expressions: one per tree, plus a vote across the
trees of a ``majorityVote`` segmentation. Scoring is then an ordinary projection that runs in
generated code on every executor, with no per-row Python and no model object on the workers.

Supported, per PMML 4.2: ``TreeModel`` and ``MiningModel`` with ``majorityVote``; predicates
``True``, ``False``, ``SimplePredicate`` (equal, notEqual, lessThan, lessOrEqual, greaterThan,
greaterOrEqual, isMissing, isNotMissing), ``CompoundPredicate`` (and, or, xor, surrogate) and
``SimpleSetPredicate``; categorical fields with declared values. Defaults apply where the
document sets nothing: a comparison with a missing value is unknown and its node is not taken;
a node with no true child gives a null prediction; a categorical value outside the declared
values, or a value that does not convert to its declared type, is invalid and gives a null
prediction. Other elements are rejected when compiling.
"""

from __future__ import annotations

import shlex
import xml.etree.ElementTree as ET
from dataclasses import dataclass, field
from importlib import resources

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISONS = {
    "equal": lambda c, v: c == v,
    "notEqual": lambda c, v: c != v,
    "lessThan": lambda c, v: c < v,
    "lessOrEqual": lambda c, v: c <= v,
    "greaterThan": lambda c, v: c > v,
    "greaterOrEqual": lambda c, v: c >= v,
}

SPARK_TYPES = {
    "double": "double",
    "float": "float",
    "integer": "long",
    "string": "string",
    "boolean": "boolean",
}


@dataclass
class DataField:
    name: str
    optype: str
    data_type: str
    values: list[str] = field(default_factory=list)


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _children(element: ET.Element, name: str | None = None) -> list[ET.Element]:
    return [c for c in element if name is None or _local(c.tag) == name]


def _child(element: ET.Element, name: str) -> ET.Element | None:
    found = _children(element, name)
    return found[0] if found else None


PREDICATES = {"True", "False", "SimplePredicate", "CompoundPredicate", "SimpleSetPredicate"}


class PmmlModel:
    """A parsed PMML document that can produce the scoring expression for its target."""

    def __init__(self, document: str):
        root = ET.fromstring(document)
        if _local(root.tag) != "PMML":
            raise ValueError("not a PMML document")
        dictionary = _child(root, "DataDictionary")
        if dictionary is None:
            raise ValueError("PMML document without a DataDictionary")
        self.fields: dict[str, DataField] = {}
        for df in _children(dictionary, "DataField"):
            values = [v.get("value") for v in _children(df, "Value") if v.get("property", "valid") == "valid"]
            self.fields[df.get("name")] = DataField(df.get("name"), df.get("optype"), df.get("dataType"), values)
        models = [c for c in root if _local(c.tag) in ("TreeModel", "MiningModel")]
        if len(models) != 1:
            raise ValueError("expected exactly one TreeModel or MiningModel")
        self.model = models[0]
        self.target = self._target(self.model)

    @classmethod
    def from_file(cls, path: str) -> "PmmlModel":
        with open(path, encoding="utf-8") as handle:
            return cls(handle.read())

    # -- schema ---------------------------------------------------------------------------

    def _target(self, model: ET.Element) -> str:
        schema = _child(model, "MiningSchema")
        targets = [m.get("name") for m in _children(schema, "MiningField") if m.get("usageType") in ("target", "predicted")]
        if len(targets) != 1:
            raise ValueError("expected exactly one target field")
        return targets[0]

    def active_fields(self, model: ET.Element | None = None) -> list[str]:
        schema = _child(model if model is not None else self.model, "MiningSchema")
        return [
            m.get("name")
            for m in _children(schema, "MiningField")
            if m.get("usageType", "active") == "active"
        ]

    def _input(self, name: str) -> Column:
        spec = self.fields.get(name)
        if spec is None:
            raise ValueError(f"field {name} is not in the DataDictionary")
        return F.col(f"`{name}`").try_cast(SPARK_TYPES.get(spec.data_type, "string"))

    def _literal(self, name: str, text: str) -> Column:
        spec = self.fields[name]
        return F.lit(text).cast(SPARK_TYPES.get(spec.data_type, "string"))

    def _invalid(self, names: list[str]) -> Column:
        """True when any input is invalid: a categorical value outside its declared values, or a
        value that does not convert to the field's declared type (such as text in a number)."""
        checks = []
        for name in names:
            spec = self.fields[name]
            raw = F.col(f"`{name}`")
            value = self._input(name)
            checks.append(raw.isNotNull() & value.isNull())
            if spec.optype == "categorical" and spec.values:
                checks.append(value.isNotNull() & ~value.isin(*[self._literal(name, v) for v in spec.values]))
        result = F.lit(False)
        for check in checks:
            result = result | check
        return result

    # -- predicates and trees -------------------------------------------------------------

    def _predicate(self, element: ET.Element) -> Column:
        kind = _local(element.tag)
        if kind == "True":
            return F.lit(True)
        if kind == "False":
            return F.lit(False)
        if kind == "SimplePredicate":
            name, op = element.get("field"), element.get("operator")
            value = self._input(name)
            if op == "isMissing":
                return value.isNull()
            if op == "isNotMissing":
                return value.isNotNull()
            if op not in COMPARISONS:
                raise ValueError(f"unsupported operator {op}")
            return COMPARISONS[op](value, self._literal(name, element.get("value")))
        if kind == "SimpleSetPredicate":
            name, op = element.get("field"), element.get("booleanOperator")
            array = _child(element, "Array")
            # Array items are separated by white space; double quotes enclose items with spaces.
            items = shlex.split(array.text or "") if array is not None else []
            member = self._input(name).isin(*[self._literal(name, i) for i in items])
            if op == "isIn":
                return member
            if op == "isNotIn":
                return ~member
            raise ValueError(f"unsupported set operator {op}")
        if kind == "CompoundPredicate":
            op = element.get("booleanOperator")
            parts = [self._predicate(c) for c in element if _local(c.tag) in PREDICATES]
            if not parts:
                raise ValueError("empty CompoundPredicate")
            if op == "surrogate":
                return F.coalesce(*parts)
            result = parts[0]
            for part in parts[1:]:
                if op == "and":
                    result = result & part
                elif op == "or":
                    result = result | part
                elif op == "xor":
                    result = result != part
                else:
                    raise ValueError(f"unsupported boolean operator {op}")
            return result
        raise ValueError(f"unsupported predicate {kind}")

    def _node_predicate(self, node: ET.Element) -> Column:
        preds = [c for c in node if _local(c.tag) in PREDICATES]
        if len(preds) != 1:
            raise ValueError("a Node needs exactly one predicate")
        return self._predicate(preds[0])

    def _node_value(self, node: ET.Element, no_true_child: str) -> Column:
        children = _children(node, "Node")
        if not children:
            return F.lit(node.get("score"))
        expr = None
        for child in children:
            condition = self._node_predicate(child)
            value = self._node_value(child, no_true_child)
            expr = F.when(condition, value) if expr is None else expr.when(condition, value)
        if no_true_child == "returnLastPrediction" and node.get("score") is not None:
            expr = expr.otherwise(F.lit(node.get("score")))
        return expr

    def _tree(self, tree: ET.Element) -> Column:
        if tree.get("missingValueStrategy", "none") != "none":
            raise ValueError("only missingValueStrategy='none' is supported")
        no_true_child = tree.get("noTrueChildStrategy", "returnNullPrediction")
        root = _child(tree, "Node")
        body = F.when(self._node_predicate(root), self._node_value(root, no_true_child))
        return F.when(~self._invalid(self.active_fields(tree)), body).cast("string")

    def _vote(self, votes: list[Column]) -> Column:
        """Most frequent non-null vote; ties go to the earlier declared target value."""
        categories = self.fields[self.target].values
        if not categories:
            raise ValueError("majority vote needs declared target values")
        tallies = []
        for position, category in enumerate(categories):
            count = sum((F.when(v == F.lit(category), 1).otherwise(0) for v in votes), F.lit(0))
            tallies.append(F.struct(count.alias("n"), F.lit(-position).alias("p"), F.lit(category).alias("c")))
        best = F.greatest(*tallies) if len(tallies) > 1 else tallies[0]
        return F.when(best["n"] > 0, best["c"])

    def score(self) -> Column:
        """The prediction for the target field as a column expression over the input columns."""
        if _local(self.model.tag) == "TreeModel":
            return self._tree(self.model).alias(self.target)
        segmentation = _child(self.model, "Segmentation")
        method = segmentation.get("multipleModelMethod")
        if method != "majorityVote":
            raise ValueError(f"unsupported multipleModelMethod {method}")
        votes = []
        for segment in _children(segmentation, "Segment"):
            trees = _children(segment, "TreeModel")
            if len(trees) != 1:
                raise ValueError("each Segment must hold one TreeModel")
            condition = self._node_predicate(segment)
            votes.append(F.when(condition, self._tree(trees[0])))
        valid = ~self._invalid(self.active_fields())
        return F.when(valid, self._vote(votes)).alias(self.target)


def regression_tree_document(
    tree: DecisionTreeRegressionModel, names: list[str], categories: dict[int, dict[float, int]], target: str
) -> str:
    """A fitted regression tree as a PMML document that :class:`PmmlModel` reads.

    ``names`` are the fields of the feature slots. ``categories`` maps the values of each categorical
    slot to the category numbers that the tree was fitted on; the document tests the values.
    """
    used: set[int] = set()

    def predicate(parent: ET.Element, slot: int, operator: str, value: str) -> None:
        if slot in categories:
            test = ET.SubElement(parent, "SimpleSetPredicate", field=names[slot], booleanOperator=operator)
            ET.SubElement(test, "Array", type="real").text = value
        else:
            ET.SubElement(parent, "SimplePredicate", field=names[slot], operator=operator, value=value)

    def describe(node, element: ET.Element) -> None:
        if node.subtreeDepth() == 0:
            element.set("score", repr(node.prediction()))
            return
        split = node.split()
        slot = split.featureIndex()
        used.add(slot)
        if slot in categories:
            left = set(split.leftCategories())
            value = " ".join(repr(v) for v, number in sorted(categories[slot].items()) if number in left)
            operators = ("isIn", "isNotIn")
        else:
            value, operators = repr(split.threshold()), ("lessOrEqual", "greaterThan")
        for child, operator in zip((node.leftChild(), node.rightChild()), operators):
            below = ET.SubElement(element, "Node")
            predicate(below, slot, operator, value)
            describe(child, below)

    top = ET.Element("Node")
    ET.SubElement(top, "True")
    describe(tree._java_obj.rootNode(), top)

    root = ET.Element("PMML", xmlns="http://www.dmg.org/PMML-4_2", version="4.2")
    ET.SubElement(root, "Header")
    dictionary = ET.SubElement(root, "DataDictionary", numberOfFields=str(len(used) + 1))
    model = ET.SubElement(root, "TreeModel", functionName="regression", splitCharacteristic="binarySplit")
    schema = ET.SubElement(model, "MiningSchema")
    for slot in sorted(used):
        kind = "categorical" if slot in categories else "continuous"
        declared = ET.SubElement(dictionary, "DataField", name=names[slot], optype=kind, dataType="double")
        for value in sorted(categories.get(slot, ())):
            ET.SubElement(declared, "Value", value=repr(value))
        ET.SubElement(schema, "MiningField", name=names[slot])
    ET.SubElement(dictionary, "DataField", name=target, optype="continuous", dataType="double")
    ET.SubElement(schema, "MiningField", name=target, usageType="target")
    model.append(top)
    ET.indent(root)
    return ET.tostring(root, encoding="unicode")


def packaged_model(name: str) -> PmmlModel:
    """A model document shipped with the library, by file name."""
    return PmmlModel(resources.files("tablekit.ml.models").joinpath(name).read_text(encoding="utf-8"))
