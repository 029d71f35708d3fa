"""User-configurable study settings. The defaults define the standard study."""

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace

from reelsift.operators.itemsets import RuleThresholds
from reelsift.operators.selection import KEEP


@dataclass(frozen=True)
class SegmentSettings:
    """The number of segments to find, and their `names` by id, in display order.

    With k=4, segments take the ids and names of the four audiences. Otherwise they are numbered by
    ascending love score as `Cluster <id>`. `names` overrides names without changing assignments.
    """

    k: int = 4
    names: Mapping[int, str] | None = None


@dataclass(frozen=True)
class TreeGrid:
    """A tree hyperparameter grid of maximum depths (None is unlimited) and minimum split sizes."""

    depths: tuple[int | None, ...]
    min_splits: tuple[int, ...]


@dataclass(frozen=True)
class ClassifySettings:
    """The number of features per selector (`picks`), and the grids for the final and content trees.

    With `scale_neighbours`, the k-NN classifier also standardizes its features.
    """

    picks: int = KEEP
    grid: TreeGrid = TreeGrid((3, 5, 7, 10, None), (2, 10, 20, 50))
    content_grid: TreeGrid = TreeGrid((3, 5, 7, 10), (2, 20, 50))
    scale_neighbours: bool = False


@dataclass(frozen=True)
class RuleSettings:
    """The maximum itemset size, thresholds per rule type, and number of rules to report."""

    max_items: int = 4
    any_rule: RuleThresholds = RuleThresholds(support=0.05, lift=1.2)
    audience: RuleThresholds = RuleThresholds(support=0.05, confidence=0.4, lift=1.3)
    exploratory: RuleThresholds = RuleThresholds(support=0.05, confidence=0.7, lift=1.4)
    rules_per_segment: int = 8
    exploratory_rules: int = 30

    @property
    def min_support(self) -> float:
        """The minimum support for itemset mining, low enough to cover every rule type."""
        return min(
            self.any_rule.support, self.audience.support, self.exploratory.support
        )


@dataclass(frozen=True)
class StudySettings:
    """The settings for each stage. With `csv_tables`, the film tables are also written as CSV."""

    segment: SegmentSettings = SegmentSettings()
    classify: ClassifySettings = ClassifySettings()
    associate: RuleSettings = RuleSettings()
    csv_tables: bool = False


def apply_overrides[T](settings: T, overrides: Mapping) -> T:
    """Apply nested overrides, such as parsed JSON, to settings. Omitted fields are unchanged."""
    field_names = [field.name for field in fields(settings)]
    if unknown := sorted(overrides.keys() - field_names):
        raise ValueError(f"Unknown settings {unknown}; choose from {field_names}.")

    def convert(name: str, value: object) -> object:
        if is_dataclass(current := getattr(settings, name)):
            return apply_overrides(current, value)
        if isinstance(value, Mapping):
            return {
                int(segment_id): segment_name
                for segment_id, segment_name in value.items()
            }
        return tuple(value) if isinstance(value, list) else value

    return replace(
        settings, **{name: convert(name, value) for name, value in overrides.items()}
    )
