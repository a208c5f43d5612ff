"""Well-known IDs and names in the knowledge graph."""

# Classes: taxons, and groups of organisms known by one common name ("commons").
TAXON = "Q16521"
COMMONS = "Q55983715"

# Properties of statements and qualifiers.
P_INSTANCE_OF = "P31"
P_OF = "P642"
P_COMMON_NAME = "P1843"
P_DIFFERENT_FROM = "P1889"
P_SUBCLASS_OF = "P7001"
P_PARENT_TAXON = "P7002"
P_SCIENTIFIC_NAME = "P7004"

# Term types. Labels and aliases count as item names.
LABEL = "label"
DESCRIPTION = "description"
ALIAS = "alias"
TERM_TYPES = (LABEL, DESCRIPTION, ALIAS)
NAME_TYPES = (LABEL, ALIAS)

# Statement value types included in the search index.
TEXT_VALUE_TYPES = ("string", "external-id")
SEARCHABLE_VALUE_TYPES = ("item", *TEXT_VALUE_TYPES)

# Languages of the bilingual reports.
ENGLISH = "en"
SPANISH = "es"
LANGUAGE_NAMES = {ENGLISH: "English", SPANISH: "Spanish"}

# Base URL for entity pages; append the entity ID.
ENTITY_URL = "https://kg.example/entity/"
