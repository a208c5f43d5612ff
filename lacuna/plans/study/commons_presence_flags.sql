SELECT *, has_label::INTEGER + has_description::INTEGER + has_alias::INTEGER + has_group::INTEGER
          + has_different_from::INTEGER AS n_fields
FROM commons_flags
