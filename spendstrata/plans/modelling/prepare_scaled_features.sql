SELECT account_id, z[1] AS fresh, z[2] AS milk, z[3] AS grocery, z[4] AS frozen, z[5] AS detergents_paper,
       z[6] AS delicassen
FROM scaled
