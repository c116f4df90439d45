"""Text templates used to train the license classifier and confirm its predictions."""

# Standard short notices for each license family, plus distinctive sentences from its published license text.
TEMPLATES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "Distributed under the terms of the Apache 2.0 license",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "GPL": [
        "Licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "Released under the GNU GPL",
        "SPDX-License-Identifier: GPL-2.0-or-later",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Licensed under CC BY-SA 4.0",
    ],
    "CC-BY-ND": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Licensed under CC BY-ND 4.0",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain under CC0 1.0 Universal",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ],
}

# Training examples for the unknown class: sentences that use license vocabulary but grant or reserve no rights.
HARD_NEGATIVES = [
    "You need a driving license to rent a car, and a copy of it is kept on file",
    "The restaurant is licensed to serve wine under the terms of the local law",
    "Researchers at MIT released a study of public transport",
    "The Apache web server, version 2.0, was released in the spring",
    "The gnu is an antelope that the general public seldom sees",
    "All seats are reserved, and all visitors have the same rights",
    "The House of Commons praised the creative work of the foundation",
    "Mozilla published version 4.0 of its free software",
    "This work is subject to the following conditions of employment",
    "The public library bought a domain and distributed the source code of its program",
    "Permission to use the hall is granted free of charge",
    "This is a work of fiction, and any likeness to a person is by chance",
]
