SELECT supplier_id, date, split, label, label_fallback FROM $labelled_features
