"""Feature recipes against independent SQL, and the same features for claims that come later."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimflow.operators.recipes import load_recipe
from claimflow.plans import recipes
from claimflow.session import materialize
from claimflow.sources.tables import current_claims
from compare import assert_same, duck

CASES = [(recipes.feature_chain_research, recipes.FEATURE_CHAIN_RESEARCH_SQL), (recipes.feature_chain_production, recipes.FEATURE_CHAIN_PRODUCTION_SQL),
         (recipes.feature_chain_v1, recipes.FEATURE_CHAIN_V1_SQL)]


@pytest.mark.parametrize("recipe, sql", CASES)
def test_features_equal_the_reference(spark, data_root, tmp_path, recipe, sql):
    root = f"{data_root}/odd"
    found = materialize(recipe(spark, root, str(tmp_path)), spark, "features")
    assert_same(found, duck(root), sql)
    assert not found.where(" or ".join(f"`{c}` is null or isnan(`{c}`)" for c in found.columns[1:])).count()
    late = current_claims(spark, root).where(F.crc32("claim_ref") % 50 == 0)
    again = load_recipe(spark, str(tmp_path)).transform(late)
    assert again.count() and not again.exceptAll(found).count()
