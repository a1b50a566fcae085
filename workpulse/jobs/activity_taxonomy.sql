-- The action taxonomy.
SELECT action AS activity, category, complexity FROM action_catalog
