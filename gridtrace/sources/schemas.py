"""Fixed schemas of the bronze contract and of the other inputs.

Bronze is written in four contract versions (v1 base, v2 adds
``n_or_accessible``, v3 adds ``iteration`` and ``memoire``, v4 adds
``turns.raison``).  Reading every file with one explicit schema reconciles
the versions by column name: a column a file lacks reads as NULL.
"""

from pyspark.sql import types as T

RUN_SCHEMA = T.StructType([
    T.StructField("schema_version", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("horodatage", T.TimestampType()),
    T.StructField("cerveau", T.StringType()),
    T.StructField("modele", T.StringType()),
    T.StructField("rayon_vision", T.IntegerType()),
    T.StructField("typologie", T.StringType()),
    T.StructField("seed", T.LongType()),
    T.StructField("taille_carte", T.IntegerType()),
    T.StructField("n_or_initial", T.IntegerType()),
    T.StructField("n_ennemis", T.IntegerType()),
    T.StructField("max_turns", T.IntegerType()),
    T.StructField("objectif", T.StringType()),
    T.StructField("pas_optimaux", T.IntegerType()),
    T.StructField("n_or_accessible", T.IntegerType()),
    T.StructField("iteration", T.IntegerType()),
    T.StructField("memoire", T.BooleanType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("turns", T.IntegerType()),
    T.StructField("ors_ramasses", T.IntegerType()),
    T.StructField("invalides", T.IntegerType()),
    T.StructField("duree_ms", T.LongType()),
    T.StructField("latence_moyenne_ms", T.LongType()),
])

TURN_SCHEMA = T.StructType([
    T.StructField("schema_version", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("tour", T.IntegerType()),
    T.StructField("direction", T.StringType()),
    T.StructField("raison", T.StringType()),
    T.StructField("latence_ms", T.LongType()),
    T.StructField("bouge", T.BooleanType()),
    T.StructField("or_ramasse", T.BooleanType()),
    T.StructField("pos_avant_row", T.IntegerType()),
    T.StructField("pos_avant_col", T.IntegerType()),
    T.StructField("pos_apres_row", T.IntegerType()),
    T.StructField("pos_apres_col", T.IntegerType()),
    T.StructField("distance_or", T.IntegerType()),
    T.StructField("ors_restants", T.IntegerType()),
])

CELL_SCHEMA = T.StructType([
    T.StructField("map_id", T.LongType()),
    T.StructField("typologie", T.StringType()),
    T.StructField("seed", T.LongType()),
    T.StructField("taille", T.IntegerType()),
    T.StructField("r", T.IntegerType()),
    T.StructField("c", T.IntegerType()),
    T.StructField("entity", T.IntegerType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("tour", T.IntegerType()),
    T.StructField("modele", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reponse", T.StringType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("modele", T.StringType()),
    T.StructField("editeur", T.StringType()),
    T.StructField("n_parametres_mds", T.DoubleType()),
    T.StructField("classe_taille", T.StringType()),
    T.StructField("parametres_publies", T.BooleanType()),
    T.StructField("commentaire", T.StringType()),
])

HISTORY_ELEMENT = T.StructType([
    T.StructField("tour", T.IntegerType()),
    T.StructField("direction", T.StringType()),
    T.StructField("raison", T.StringType()),
    T.StructField("latence_ms", T.LongType()),
    T.StructField("bouge", T.BooleanType()),
    T.StructField("pos_avant", T.ArrayType(T.IntegerType())),
    T.StructField("pos_apres", T.ArrayType(T.IntegerType())),
    T.StructField("or_ramasse", T.BooleanType()),
    T.StructField("distance_or", T.IntegerType()),
    T.StructField("ors_restants", T.IntegerType()),
])

RESULT_STRUCT = T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("turns", T.IntegerType()),
    T.StructField("moves", T.ArrayType(T.StringType())),
    T.StructField("ors_ramasses", T.IntegerType()),
    T.StructField("invalides", T.IntegerType()),
    T.StructField("duree_ms", T.LongType()),
    T.StructField("latence_moyenne_ms", T.LongType()),
    T.StructField("historique", T.ArrayType(HISTORY_ELEMENT)),
])

RESULT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("horodatage", T.TimestampType()),
    T.StructField("cerveau", T.StringType()),
    T.StructField("modele", T.StringType()),
    T.StructField("rayon_vision", T.IntegerType()),
    T.StructField("typologie", T.StringType()),
    T.StructField("seed", T.LongType()),
    T.StructField("taille_carte", T.IntegerType()),
    T.StructField("n_or_initial", T.IntegerType()),
    T.StructField("n_ennemis", T.IntegerType()),
    T.StructField("max_turns", T.IntegerType()),
    T.StructField("objectif", T.StringType()),
    T.StructField("resultat", RESULT_STRUCT),
])

# Columns the record contract requires to be filled, per bronze table.
RUN_REQUIRED = [
    "schema_version", "run_id", "horodatage", "cerveau", "typologie", "taille_carte",
    "n_or_initial", "n_ennemis", "max_turns", "objectif", "success", "turns",
    "ors_ramasses", "invalides", "duree_ms", "latence_moyenne_ms",
]
TURN_REQUIRED = [
    "schema_version", "run_id", "tour", "latence_ms", "bouge", "or_ramasse",
    "pos_avant_row", "pos_avant_col", "pos_apres_row", "pos_apres_col", "ors_restants",
]

CURRENT_VERSION = 4
