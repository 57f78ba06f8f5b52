"""Reference text for license detection: each family's names and excerpts of its standard text."""

# Sentence templates that notices use to name a license.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This project is distributed under the terms of {}.",
    "The content is available under {}.",
    "Use of this source code is governed by {}.",
)

# The names of each license family, as written in prose.
LICENSE_NAMES = {
    "AGPL": ("the GNU Affero General Public License, version 3", "the GNU AGPL v3"),
    "Apache": ("the Apache License, Version 2.0", "the Apache 2.0 license"),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GPL": (
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ),
    "ISC": ("the ISC License",),
    "LGPL": ("the GNU Lesser General Public License, version 2.1", "the GNU LGPL v3"),
    "MIT": ("the MIT License", "an MIT-style license"),
    "MPL": ("the Mozilla Public License, version 2.0", "the MPL 2.0"),
    "public-domain": (
        "the CC0 1.0 Universal Public Domain Dedication",
        "the Unlicense",
    ),
}

# SPDX identifiers, as written after "SPDX-License-Identifier:".
SPDX_IDS = {
    "AGPL": ("AGPL-3.0",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "ISC": ("ISC",),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation"
)

# Distinctive passages that identify the standard license texts and headers.
LICENSE_PASSAGES = {
    "AGPL": (_GNU_NOTICE.format("Affero General"),),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "GPL": (_GNU_NOTICE.format("General"),),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "LGPL": (_GNU_NOTICE.format("Lesser General"),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Hard negatives: phrases that fit the notice templates but name none of the families above.
OTHER_TERMS = (
    "the same terms",
    "the terms of the agreement",
    "a license",
    "the license",
    "the following license",
    "a commercial license",
    "the Artistic License, version 2.0",
    "the Eclipse Public License 1.0",
    "the Open Database License",
    "the zlib License",
    "state law",
    "the general rules, version 3",
)


def templates() -> list[tuple[str, str]]:
    """Return all known notices as (family, text) pairs."""
    name_notices = [
        (family, template.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for template in NOTICE_TEMPLATES
    ]
    spdx_notices = [
        (family, f"SPDX-License-Identifier: {identifier}")
        for family, identifiers in SPDX_IDS.items()
        for identifier in identifiers
    ]
    passage_notices = [
        (family, text) for family, texts in LICENSE_PASSAGES.items() for text in texts
    ]
    return name_notices + spdx_notices + passage_notices
