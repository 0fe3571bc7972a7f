"""Wordings by which texts state their licences."""

from __future__ import annotations

NAMES = {
    "MIT": ["MIT License", "MIT", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause"],
    "BSD": ["BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "EPL-2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
"""Names of licences, as in "released under the MIT License"."""

for short, long, versions in (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",))):
    for v in versions:
        full = v if "." in v else f"{v}.0"
        stated = [f"GNU {long} Public License{form}" for form in (f", version {v}", f" v{v}", f" v{full}", f", version {full}")] + [f"GNU {short} v{v}", f"{short}v{v}", f"{short}-{full}"]
        NAMES[f"{short}-{full}-only"] = [*stated, f"{short}-{full}-only"]
        NAMES[f"{short}-{full}-or-later"] = [f"{name} or later" for name in stated[:-1]] + [f"{short}v{v}+", f"{short}-{full}-or-later"]

for code, words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for v, scope in (("4.0", "International"), ("3.0", "Unported")):
        NAMES[f"CC-{code}-{v}"] = [f"CC {code} {v}", f"Creative Commons {words} {v} {scope} License", f"Creative Commons {words} {v} License"]

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"""
_BSD_2 = f"""{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"""

WORDINGS = [
    ("MIT", f"{_MIT}, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MIT", f"{_MIT}, subject to the following conditions: The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software."),
    ("MIT-0", f"{_MIT}."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License."""),
    ("Apache-2.0", """"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document."""),
    ("BSD-3-Clause", f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", _BSD_2),
    ("BSD", _BSD),
    *(("ISC", f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.") for both in ("and/or", "and")),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    *(
        (f"{short}-{full}-{later}", f"you can redistribute it and/or modify it under the terms of the GNU {long} Public License{text}")
        for short, long, v, full in (("GPL", "General", "2", "2.0"), ("GPL", "General", "3", "3.0"), ("LGPL", "Lesser General", "2.1", "2.1"), ("LGPL", "Lesser General", "3", "3.0"), ("AGPL", "Affero General", "3", "3.0"))
        for later, text in (
            *(("or-later", f" as published by the Free Software Foundation{stop} either version {v} of the License, or (at your option) any later version.") for stop in ",;"),
            *(("only", f" as published by the Free Software Foundation{stop} version {v} of the License.") for stop in ",;"),
            ("only", f" version {v} as published by the Free Software Foundation."),
        )
    ),
    *(
        (name, f"GNU {title} PUBLIC LICENSE Version {version}")
        for name, title, version in (
            ("GPL-2.0", "GENERAL", "2, June 1991"), ("GPL-3.0", "GENERAL", "3, 29 June 2007"), ("LGPL-2.1", "LESSER GENERAL", "2.1, February 1999"),
            ("LGPL-3.0", "LESSER GENERAL", "3, 29 June 2007"), ("AGPL-3.0", "AFFERO GENERAL", "3, 19 November 2007"),
        )
    ),
]
"""Licence and wording of its text or usual notice.  A licence's own title does not
say whether later versions hold, so its name is without that."""

RESERVED = "All-Rights-Reserved"
"""The name of a notice that counts where a text states no licence."""

RULES = [*WORDINGS, (RESERVED, "All rights reserved."), *((licence, f"Licensed under {name}.") for licence, names in NAMES.items() for name in names)]
"""Licence and wording.  Case, punctuation and line breaks do not matter, nor which
of the usual verbs and articles stand before a licence's name."""
